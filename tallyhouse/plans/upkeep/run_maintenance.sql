WITH dated AS (
    SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM events_hot
), rollup_rows AS (
    SELECT 'mv_daily_active_users' AS name, tenant_id, count(DISTINCT user_id) AS measure
    FROM dated GROUP BY tenant_id, event_date
    UNION ALL
    SELECT 'mv_event_type_summary', tenant_id, count(*)
    FROM dated GROUP BY tenant_id, event_date, event_name
    UNION ALL
    SELECT 'mv_revenue_summary', tenant_id, count(*)
    FROM dated WHERE event_name = 'purchase' AND (properties ->> 'amount') IS NOT NULL
    GROUP BY tenant_id, event_date
    UNION ALL
    SELECT 'mv_weekly_cohort_retention', tenant_id, count(*)
    FROM tenant_users WHERE first_seen_at IS NOT NULL
    GROUP BY tenant_id, date_trunc('week', first_seen_at AT TIME ZONE 'UTC')
), rollups (name) AS (
    VALUES ('mv_daily_active_users'), ('mv_event_type_summary'), ('mv_revenue_summary'),
        ('mv_weekly_cohort_retention')
), archived AS (
    SELECT event_id, event_time FROM events_archive
    UNION
    SELECT event_id, event_time FROM dated WHERE event_date < DATE '2025-06-01'
)
SELECT name AS table_name, count(measure) AS row_count
FROM rollups LEFT JOIN rollup_rows USING (name)
GROUP BY name
UNION ALL SELECT 'tenants', count(*) FROM tenants
UNION ALL SELECT 'tenant_users', count(*) FROM tenant_users
UNION ALL SELECT 'events_hot', count(*) FROM dated WHERE event_date >= DATE '2025-06-01'
UNION ALL SELECT 'events_archive', count(*) FROM archived
UNION ALL SELECT 'event_dedup', count(*) FROM event_dedup
WHERE received_at >= TIMESTAMPTZ '2026-06-15 03:00:00+00' - INTERVAL 48 HOURS
