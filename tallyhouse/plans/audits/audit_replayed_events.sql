WITH history AS (
    SELECT * FROM events_hot
    UNION ALL
    SELECT * EXCLUDE (archived_at)
    FROM events_archive ANTI JOIN events_hot USING (event_id, event_time)
)
SELECT event_id, count(DISTINCT event_time) AS copies,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM history
GROUP BY event_id
HAVING copies > 1
