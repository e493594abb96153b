WITH remaining AS (
    SELECT tenant_id, true AS stays
    FROM tenants ANTI JOIN (FROM tenant_changes WHERE change_kind = 'delete') USING (tenant_id)
)
SELECT 'tenants' AS table_name, count(*) - count(stays) AS rows_removed, count(stays) AS rows_kept
FROM tenants LEFT JOIN remaining USING (tenant_id)
UNION ALL
SELECT 'tenant_users', count(*) - count(stays), count(stays)
FROM tenant_users LEFT JOIN remaining USING (tenant_id)
UNION ALL
SELECT 'events_hot', count(*) - count(stays), count(stays)
FROM events_hot LEFT JOIN remaining USING (tenant_id)
UNION ALL
SELECT 'events_archive', count(*) - count(stays), count(stays)
FROM events_archive LEFT JOIN remaining USING (tenant_id)
UNION ALL
SELECT 'event_dedup', count(*) - count(stays), count(stays)
FROM event_dedup LEFT JOIN remaining USING (tenant_id)
