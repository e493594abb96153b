WITH all_tenants AS (
    SELECT tenant_id, name, slug, plan_type FROM tenants
    UNION ALL
    SELECT tenant_id, name, slug, plan_type FROM tenant_changes WHERE change_kind = 'insert'
), all_users AS (
    SELECT tenant_id, user_id FROM tenant_users
    UNION ALL
    SELECT tenant_id, user_id FROM user_imports
), all_events AS (
    SELECT event_id, tenant_id, user_id, event_name, event_time FROM events_hot
    UNION ALL
    SELECT event_id, tenant_id, user_id, event_name, event_time FROM ingest_calls
)
SELECT 'tenants' AS table_name, 'not_null' AS constraint_name, count(*) AS violations
FROM all_tenants WHERE name IS NULL OR slug IS NULL
UNION ALL
SELECT 'users', 'not_null', count(*) FROM all_users WHERE tenant_id IS NULL OR user_id IS NULL
UNION ALL
SELECT 'events', 'not_null', count(*) FROM all_events
WHERE tenant_id IS NULL OR user_id IS NULL OR event_name IS NULL OR event_time IS NULL
UNION ALL
SELECT 'tenants', 'primary_key', count(tenant_id) - count(DISTINCT tenant_id) FROM all_tenants
UNION ALL
SELECT 'users', 'primary_key', count(*) - count(DISTINCT (tenant_id, user_id))
FROM all_users WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL
UNION ALL
SELECT 'events', 'primary_key', count(*) - count(DISTINCT (event_id, event_time))
FROM all_events WHERE event_id IS NOT NULL AND event_time IS NOT NULL
UNION ALL
SELECT 'archive', 'primary_key', count(*) - count(DISTINCT (event_id, event_time))
FROM events_archive
UNION ALL
SELECT 'log', 'primary_key', count(event_id) - count(DISTINCT event_id) FROM event_dedup
UNION ALL
SELECT 'tenants', 'unique_slug', count(slug) - count(DISTINCT slug) FROM all_tenants
UNION ALL
SELECT 'tenants', 'plan_domain', count(*) FROM all_tenants
WHERE plan_type NOT IN ('free', 'pro', 'enterprise')
UNION ALL
SELECT 'users', 'tenant_reference', count(tenant_id)
FROM all_users ANTI JOIN all_tenants USING (tenant_id)
