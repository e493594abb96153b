WITH timely AS (
    SELECT * FROM events_hot
    WHERE event_time BETWEEN ingested_at - INTERVAL 2160 HOURS AND ingested_at + INTERVAL 1 HOUR
), choices AS (
    SELECT *, properties ->> 'product_id' AS product_id
    FROM timely
    WHERE json_type(properties, '$.product_id') = 'VARCHAR'
)
SELECT event_id, event_time, tenant_id, user_id, product_id, (
    SELECT min(p.event_time) FROM choices p
    WHERE p.event_name = 'purchase'
        AND p.tenant_id = c.tenant_id AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS
) AS purchased_at
FROM choices c
WHERE event_name = 'add_to_cart'
