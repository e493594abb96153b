WITH purchases AS (
    SELECT *, CAST(properties ->> 'amount' AS DECIMAL(38, 6)) AS amount
    FROM events_hot
    WHERE event_name = 'purchase'
)
SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(amount) AS purchase_count,
    CAST(round(sum(amount), 2) AS DECIMAL(38, 2)) AS total_revenue,
    count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS unique_buyers
FROM purchases
GROUP BY ALL
HAVING purchase_count > 0
