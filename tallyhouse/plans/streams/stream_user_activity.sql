SELECT tenant_id, user_id, min(event_time) AS first_seen_at, max(event_time) AS last_seen_at
FROM ingest_calls
WHERE tenant_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
