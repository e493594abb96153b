SELECT tenant_id, user_id, email, display_name, coalesce(metadata, '{}') AS metadata,
    min(event_time) AS first_seen_at,
    max(event_time) AS last_seen_at,
    count(*) AS event_count
FROM events_hot LEFT JOIN tenant_users USING (tenant_id, user_id)
WHERE tenant_id = '7c1e5a90-3b42-4d68-9f07-52a8c4e1b6d3'
GROUP BY ALL
