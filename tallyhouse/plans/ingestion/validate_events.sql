WITH checked AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_full_match(event_name, ' *') THEN 'event_name blank'
        WHEN event_time > received_at + INTERVAL 1 HOUR THEN 'future event'
        WHEN event_time < received_at - INTERVAL 2160 HOURS THEN 'event too old'
        WHEN NOT EXISTS (FROM tenants t WHERE t.tenant_id = c.tenant_id AND t.is_active)
            THEN 'invalid tenant'
        WHEN event_id IS NULL OR user_id IS NULL OR event_name IS NULL OR event_time IS NULL
            THEN 'missing field'
    END AS reject_reason
    FROM ingest_calls c
)
SELECT call_id, event_id, reject_reason FROM checked
