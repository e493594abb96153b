SELECT tenant_id, name AS tenant_name, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(DISTINCT user_id) AS dau
FROM events_hot JOIN tenants USING (tenant_id)
WHERE ingested_at < TIMESTAMPTZ '2026-06-15 01:00:00+00'
GROUP BY ALL
ORDER BY event_date DESC, tenant_id
