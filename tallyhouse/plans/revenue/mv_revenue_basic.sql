SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS total_revenue,
    count(properties ->> 'amount') AS purchase_count
FROM events_hot
WHERE event_name = 'purchase'
GROUP BY ALL
HAVING purchase_count > 0
