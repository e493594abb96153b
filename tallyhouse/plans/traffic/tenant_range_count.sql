SELECT count(*) AS event_count
FROM events_hot
WHERE tenant_id = '7c1e5a90-3b42-4d68-9f07-52a8c4e1b6d3'
    AND CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) = DATE '2026-04-01'
