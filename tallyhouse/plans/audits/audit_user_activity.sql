WITH every_row AS (
    SELECT tenant_id, user_id, event_time FROM events_hot
    UNION ALL
    SELECT tenant_id, user_id, event_time FROM events_archive
), observed AS (
    SELECT tenant_id, user_id,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM every_row
    GROUP BY ALL
)
SELECT tenant_id, user_id, CASE
    WHEN tenant_id NOT IN (SELECT tenant_id FROM tenants) THEN 'no tenant'
    WHEN created_at IS NULL THEN 'no profile'
    WHEN first_seen_at IS NULL OR last_seen_at IS NULL THEN 'bounds unset'
    WHEN first_seen_at > first_event_time OR last_seen_at < last_event_time THEN 'bounds too narrow'
END AS problem, first_event_time, last_event_time
FROM observed LEFT JOIN tenant_users USING (tenant_id, user_id)
WHERE problem IS NOT NULL
