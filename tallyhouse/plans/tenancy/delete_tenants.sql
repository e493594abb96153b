WITH known AS (
    SELECT tenant_id FROM tenants
    UNION SELECT tenant_id FROM tenant_users
    UNION SELECT tenant_id FROM events_hot
), judged AS (
    SELECT tenant_id, NOT EXISTS (
        FROM tenant_changes c WHERE c.tenant_id = known.tenant_id AND change_kind = 'delete'
    ) AS stays
    FROM known
)
SELECT tenant_id, stays AND tenant_id IN (SELECT tenant_id FROM tenants) AS tenant_exists,
    (SELECT count(*) FROM tenant_users u WHERE u.tenant_id = j.tenant_id AND stays) AS user_count,
    (SELECT count(*) FROM events_hot e WHERE e.tenant_id = j.tenant_id) AS event_count
FROM judged j
