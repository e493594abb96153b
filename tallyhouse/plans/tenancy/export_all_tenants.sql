WITH history AS (
    SELECT * FROM events_hot
    UNION ALL
    SELECT * EXCLUDE (archived_at)
    FROM events_archive ANTI JOIN events_hot USING (event_id, event_time)
)
SELECT tenant_id, count(event_id) AS event_count, count(DISTINCT user_id) AS user_count,
    count(event_id) - count(tenant_users.created_at) AS events_without_profile,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM tenants
LEFT JOIN history USING (tenant_id)
LEFT JOIN tenant_users USING (tenant_id, user_id)
GROUP BY ALL
