WITH stored AS (
    SELECT * FROM events_hot
    WHERE NOT regexp_full_match(event_name, ' *')
        AND event_time >= TIMESTAMPTZ '2026-06-15 03:00:00+00' - INTERVAL 2160 HOURS
        AND event_time <= TIMESTAMPTZ '2026-06-15 03:00:00+00' + INTERVAL 1 HOUR
        AND tenant_id IN (SELECT tenant_id FROM tenants WHERE is_active)
), people AS (
    SELECT tenant_id, user_id FROM tenant_users UNION SELECT tenant_id, user_id FROM stored
), known AS (
    SELECT tenant_id FROM tenants
    UNION SELECT tenant_id FROM tenant_users
    UNION SELECT tenant_id FROM events_hot
)
SELECT k.tenant_id,
    (SELECT count(*) FROM people WHERE tenant_id = k.tenant_id) AS users_stored,
    count(event_id) AS events_stored,
    (SELECT count(*) FROM events_hot WHERE tenant_id = k.tenant_id) - count(event_id)
        AS events_rejected,
    count(DISTINCT CAST(event_time AT TIME ZONE 'UTC' AS DATE)) AS active_days,
    min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM known k LEFT JOIN stored ON stored.tenant_id = k.tenant_id
GROUP BY k.tenant_id
