WITH stored AS (
    SELECT 'tenants' AS table_name, tenant_id FROM tenants
    UNION ALL SELECT 'tenant_users', tenant_id FROM tenant_users
    UNION ALL SELECT 'events_hot', tenant_id FROM events_hot
    UNION ALL SELECT 'events_archive', tenant_id FROM events_archive
    UNION ALL SELECT 'event_dedup', tenant_id FROM event_dedup
), expected (table_name) AS (
    VALUES ('tenants'), ('tenant_users'), ('events_hot'), ('events_archive'), ('event_dedup')
)
SELECT 'admin' AS reader, table_name,
    count(tenant_id) AS row_count, count(DISTINCT tenant_id) AS tenant_count
FROM expected LEFT JOIN stored USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'tenant', table_name, count(tenant_id), count(DISTINCT tenant_id)
FROM expected
LEFT JOIN (FROM stored WHERE tenant_id = '7c1e5a90-3b42-4d68-9f07-52a8c4e1b6d3') USING (table_name)
GROUP BY ALL
