WITH newest AS (
    SELECT DISTINCT ON (tenant_id, user_id) *
    FROM user_imports SEMI JOIN tenants USING (tenant_id)
    WHERE user_id IS NOT NULL AND (metadata IS NULL OR json_valid(metadata))
    ORDER BY import_id DESC
)
SELECT tenant_id, user_id, coalesce(n.email, u.email) AS email,
    coalesce(n.display_name, u.display_name) AS display_name,
    coalesce(n.metadata, u.metadata, '{}') AS metadata, first_seen_at, last_seen_at,
    coalesce(u.created_at, n.created_at, TIMESTAMPTZ '2026-06-15 03:00:00+00') AS created_at
FROM tenant_users u FULL JOIN newest n USING (tenant_id, user_id)
