WITH timely AS (
    SELECT * FROM events_hot
    WHERE event_time BETWEEN ingested_at - INTERVAL 2160 HOURS AND ingested_at + INTERVAL 1 HOUR
)
SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    count(DISTINCT user_id) AS dau
FROM timely
GROUP BY ALL
