WITH products AS (
    SELECT tenant_id, properties ->> 'product_id' AS product_id,
        sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS revenue,
        count(*) AS purchases, count(DISTINCT user_id) AS buyers
    FROM events_hot
    WHERE event_name = 'purchase' AND (properties ->> 'amount') IS NOT NULL
        AND json_type(properties, '$.product_id') = 'VARCHAR'
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tenant_id ORDER BY revenue DESC) AS rnk
FROM products
QUALIFY rnk <= 5
