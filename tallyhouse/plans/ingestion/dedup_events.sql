SELECT event_id, call_id, tenant_id, user_id, event_name, event_time,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM (SELECT DISTINCT * FROM ingest_calls) ANTI JOIN event_dedup USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time NULLS LAST, call_id) = 1
