WITH timely AS (
    SELECT * FROM events_hot
    WHERE event_time BETWEEN ingested_at - INTERVAL 2160 HOURS AND ingested_at + INTERVAL 1 HOUR
), gaps AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTES AS is_new
    FROM timely
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_new) OVER timeline AS session_no
    FROM gaps
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
)
SELECT tenant_id, user_id,
    min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count
FROM numbered
GROUP BY tenant_id, user_id, session_no
