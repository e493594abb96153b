WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTES AS is_new
    FROM events_hot
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_new) OVER timeline AS session_no
    FROM gaps
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
)
SELECT tenant_id, user_id, session_no,
    min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    first(event_name ORDER BY event_time, event_id) AS entry_event,
    last(event_name ORDER BY event_time, event_id) AS exit_event,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY ALL
