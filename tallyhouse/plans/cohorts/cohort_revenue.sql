WITH history AS (
    SELECT * FROM events_hot
    UNION ALL
    SELECT * EXCLUDE (archived_at)
    FROM events_archive ANTI JOIN events_hot USING (event_id, event_time)
), members AS (
    SELECT tenant_id, user_id,
        CAST(date_trunc('month', first_seen_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY tenant_id, cohort_month) AS cohort_size
    FROM tenant_users
    WHERE first_seen_at IS NOT NULL
), cells AS (
    SELECT tenant_id, cohort_month,
        CAST(date_diff('month', cohort_month, event_time AT TIME ZONE 'UTC') AS INTEGER)
            AS month_offset,
        cohort_size, sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS revenue
    FROM members JOIN history USING (tenant_id, user_id)
    WHERE event_name = 'purchase' AND (properties ->> 'amount') IS NOT NULL AND month_offset >= 0
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER so_far AS cumulative_revenue,
    CAST(sum(revenue) OVER so_far AS DOUBLE) / cohort_size AS value_per_user
FROM cells
WINDOW so_far AS (PARTITION BY tenant_id, cohort_month ORDER BY month_offset)
