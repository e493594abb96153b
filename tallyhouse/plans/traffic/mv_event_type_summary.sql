SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, event_name,
    count(*) AS event_count
FROM events_hot
GROUP BY ALL
