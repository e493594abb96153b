SELECT strftime(range_start, 'events_%Y_%m') AS partition_name, range_start,
    last_day(range_start) + 1 AS range_end, count(*) AS estimated_rows
FROM (
    SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS range_start
    FROM events_hot
)
GROUP BY ALL
ORDER BY partition_name
