SELECT tenant_id, name AS tenant_name, count(*) AS sales,
    sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))) AS revenue
FROM events_hot JOIN tenants USING (tenant_id)
WHERE event_name = 'purchase'
GROUP BY ALL
