WITH history AS (
    SELECT * FROM events_hot
    UNION ALL
    SELECT * EXCLUDE (archived_at)
    FROM events_archive ANTI JOIN events_hot USING (event_id, event_time)
)
SELECT tenant_id, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month,
    count(*) AS event_count, count(DISTINCT user_id) AS active_users,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(
        sum(if(event_name = 'purchase', CAST(properties ->> 'amount' AS DECIMAL(38, 6)), 0)), 0
    ) AS revenue
FROM history
GROUP BY ALL
