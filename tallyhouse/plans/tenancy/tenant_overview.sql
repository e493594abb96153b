WITH recent AS (
    SELECT * FROM events_hot WHERE event_time >= TIMESTAMPTZ '2026-05-16 03:00:00+00'
), lapsed AS (
    SELECT * FROM tenant_users ANTI JOIN recent USING (tenant_id, user_id)
)
SELECT tenant_id, name AS tenant_name, plan_type, is_active,
    (SELECT count(*) FROM tenant_users WHERE tenant_id = t.tenant_id) AS profiles,
    (SELECT count(*) FROM recent WHERE tenant_id = t.tenant_id) AS recent_events,
    (SELECT count(DISTINCT user_id) FROM recent WHERE tenant_id = t.tenant_id) AS active_users,
    (SELECT count(*) FROM lapsed WHERE tenant_id = t.tenant_id) AS lapsed_users,
    (
        SELECT coalesce(sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))), 0)
        FROM recent WHERE tenant_id = t.tenant_id AND event_name = 'purchase'
    ) AS recent_revenue,
    (SELECT max(event_time) FROM events_hot WHERE tenant_id = t.tenant_id) AS last_event_time
FROM tenants t
