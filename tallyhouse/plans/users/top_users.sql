WITH counts AS (
    SELECT tenant_id, user_id, count(*) AS event_count FROM events_hot GROUP BY ALL
)
SELECT tenant_id, name AS tenant_name, user_id, event_count,
    rank() OVER (PARTITION BY tenant_id ORDER BY event_count DESC) AS rnk
FROM counts JOIN tenants USING (tenant_id)
QUALIFY rnk <= 5
