WITH counts AS (
    SELECT tenant_id, event_name, count(*) AS event_count FROM events_hot GROUP BY ALL
), totals AS (
    SELECT tenant_id, count(*) AS total FROM events_hot GROUP BY ALL
)
SELECT tenant_id, name AS tenant_name, event_name, event_count,
    CAST((20000 * event_count + total) // (2 * total) * 0.01 AS DECIMAL(5, 2)) AS pct
FROM counts JOIN totals USING (tenant_id) JOIN tenants USING (tenant_id)
