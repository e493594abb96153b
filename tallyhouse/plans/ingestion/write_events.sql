SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS event_month, tenant_id,
    count(*) AS row_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM events_hot
GROUP BY ALL
