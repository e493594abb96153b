SELECT events_hot.*, email, display_name, metadata AS user_metadata
FROM events_hot LEFT JOIN tenant_users USING (tenant_id, user_id)
WHERE tenant_id = '7c1e5a90-3b42-4d68-9f07-52a8c4e1b6d3'
