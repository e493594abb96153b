WITH signed_up AS (
    SELECT tenant_id, user_id, min(event_time) AS time1
    FROM events_hot
    WHERE event_name = 'signup'
    GROUP BY ALL
), carted AS (
    SELECT *, (
        SELECT min(event_time) FROM events_hot e
        WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
            AND event_name = 'add_to_cart' AND event_time > time1
    ) AS time2
    FROM signed_up u
), bought AS (
    SELECT *, (
        SELECT min(event_time) FROM events_hot e
        WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
            AND event_name = 'purchase' AND event_time > time2
    ) AS time3
    FROM carted u
)
SELECT tenant_id, CAST(date_trunc('week', time1 AT TIME ZONE 'UTC') AS DATE) AS signup_week,
    count(time1) AS stage1, count(time2) AS stage2, count(time3) AS stage3,
    median(epoch_us(time3) - epoch_us(time1)) / 1e6 AS median_seconds
FROM bought
GROUP BY ALL
