WITH every_row AS (
    SELECT tenant_id, user_id, event_time FROM events_hot
    UNION ALL
    SELECT tenant_id, user_id, event_time FROM events_archive
), members AS (
    SELECT tenant_id, user_id,
        CAST(date_trunc('week', first_seen_at AT TIME ZONE 'UTC') AS DATE) AS cohort_week,
        count(*) OVER (PARTITION BY tenant_id, cohort_week) AS cohort_size
    FROM tenant_users
    WHERE first_seen_at IS NOT NULL
), cells AS (
    SELECT tenant_id, cohort_week,
        CAST((CAST(event_time AT TIME ZONE 'UTC' AS DATE) - cohort_week) // 7 AS INTEGER)
            AS week_offset,
        cohort_size, count(DISTINCT user_id) AS active_users
    FROM members JOIN every_row USING (tenant_id, user_id)
    WHERE CAST(event_time AT TIME ZONE 'UTC' AS DATE) >= cohort_week
    GROUP BY ALL
)
SELECT *,
    CAST((20000 * active_users + cohort_size) // (2 * cohort_size) * 0.01 AS DECIMAL(5, 2))
        AS retention_pct
FROM cells
