SELECT DISTINCT call_id, caller_tenant_id, tenant_id, event_id,
    if(caller_tenant_id IS NULL, 'tenant not set', 'wrong tenant') AS violation
FROM ingest_calls
WHERE is_admin IS NOT TRUE AND (caller_tenant_id = tenant_id) IS NOT TRUE
