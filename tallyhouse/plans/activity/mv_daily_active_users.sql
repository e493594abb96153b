SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(DISTINCT user_id) AS dau
FROM events_hot
GROUP BY ALL
