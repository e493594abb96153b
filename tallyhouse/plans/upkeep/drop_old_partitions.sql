SELECT strftime(event_time AT TIME ZONE 'UTC', 'events_%Y_%m') AS dropped_partition,
    count(*) AS rows_dropped, 'DROPPED' AS action
FROM events_hot
WHERE event_time < TIMESTAMPTZ '2025-06-01 00:00:00+00'
GROUP BY ALL
