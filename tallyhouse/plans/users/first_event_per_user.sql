SELECT DISTINCT ON (tenant_id, user_id) *
FROM events_hot
ORDER BY event_time, event_id
