WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTES AS is_new
    FROM events_hot
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (is_new) OVER timeline AS session_no
    FROM gaps
    WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
), runs AS (
    SELECT tenant_id, user_id, event_name AS step1,
        lead(event_name, 1) OVER visit AS step2, lead(event_name, 2) OVER visit AS step3
    FROM numbered
    WINDOW visit AS (PARTITION BY tenant_id, user_id, session_no ORDER BY event_time, event_id)
), paths AS (
    SELECT tenant_id, step1, step2, step3,
        count(*) AS occurrences, count(DISTINCT user_id) AS user_count
    FROM runs
    WHERE step3 IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY tenant_id ORDER BY occurrences DESC) AS rnk
FROM paths
QUALIFY rnk <= 5
