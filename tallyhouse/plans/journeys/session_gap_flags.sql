SELECT event_id, tenant_id, user_id, event_time,
    if(
        epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) > 30 * 60 * 1000000,
        'new_session',
        'same_session'
    ) AS session_flag
FROM events_hot
WINDOW timeline AS (PARTITION BY tenant_id, user_id ORDER BY event_time, event_id)
