WITH buyers AS (
    SELECT tenant_id, user_id, sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS spend
    FROM events_hot
    WHERE event_name = 'purchase'
    GROUP BY ALL
)
SELECT * FROM buyers
WINDOW tenant AS (PARTITION BY tenant_id)
QUALIFY spend * count(spend) OVER tenant > sum(spend) OVER tenant
