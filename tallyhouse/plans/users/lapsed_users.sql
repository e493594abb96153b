SELECT tenant_id, name AS tenant_name, user_id, last_seen_at
FROM tenant_users
JOIN tenants USING (tenant_id)
ANTI JOIN (FROM events_hot WHERE event_time >= TIMESTAMPTZ '2026-05-16 03:00:00+00')
    USING (tenant_id, user_id)
