WITH timely AS (
    SELECT * FROM events_hot
    WHERE event_time BETWEEN ingested_at - INTERVAL 2160 HOURS AND ingested_at + INTERVAL 1 HOUR
)
SELECT tenant_id, name AS tenant_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(*) AS purchase_count,
    sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS total_revenue
FROM timely JOIN tenants USING (tenant_id)
WHERE event_name = 'purchase' AND (properties ->> 'amount') IS NOT NULL
GROUP BY ALL
