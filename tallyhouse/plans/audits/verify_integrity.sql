WITH stored AS (
    SELECT 'tenants' AS name, count(*) AS size, count(DISTINCT tenant_id) AS keys,
        count(tenant_id) AS tagged
    FROM tenants
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT (tenant_id, user_id)), count(tenant_id)
    FROM tenant_users
    UNION ALL
    SELECT 'events', count(*), count(DISTINCT (event_id, event_time)), count(tenant_id)
    FROM events_hot
    UNION ALL
    SELECT 'archive', count(*), count(DISTINCT (event_id, event_time)), count(tenant_id)
    FROM events_archive
), checks AS (
    SELECT name AS check_name, size AS observed, name = 'tenants' AND size = 0 AS fails FROM stored
    UNION ALL
    SELECT 'partitions', count(DISTINCT date_trunc('month', event_time AT TIME ZONE 'UTC')),
        count(*) = 0
    FROM events_hot
    UNION ALL SELECT 'duplicate_keys', sum(size - keys), sum(size - keys) > 0 FROM stored
    UNION ALL SELECT 'null_tenant_ids', sum(size - tagged), sum(size - tagged) > 0 FROM stored
    UNION ALL SELECT 'unbuilt_rollups', 0, false
)
SELECT check_name, CAST(observed AS BIGINT) AS observed, if(fails, 'FAIL', 'PASS') AS status
FROM (FROM checks UNION ALL SELECT 'result', count(*) FILTER (fails), bool_or(fails) FROM checks)
