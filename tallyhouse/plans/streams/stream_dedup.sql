WITH RECURSIVE calls AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, call_id) AS position
    FROM (SELECT DISTINCT * FROM ingest_calls WHERE event_id IS NOT NULL)
), walk AS (
    SELECT event_id, position, received_at AS passed_at, true AS passes
    FROM calls
    WHERE position = 1
    UNION ALL
    SELECT c.event_id, c.position,
        if(received_at > passed_at + INTERVAL 48 HOURS, received_at, passed_at),
        received_at > passed_at + INTERVAL 48 HOURS
    FROM walk w JOIN calls c ON c.event_id = w.event_id AND c.position = w.position + 1
)
SELECT call_id, event_id, tenant_id, event_time, received_at
FROM calls JOIN walk USING (event_id, position)
WHERE passes
