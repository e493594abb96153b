WITH seen AS (
    SELECT tenant_id, user_id, min(event_time) AS earliest, max(event_time) AS latest
    FROM ingest_calls SEMI JOIN tenants USING (tenant_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT tenant_id, user_id, email, display_name, coalesce(metadata, '{}') AS metadata,
    least(first_seen_at, earliest) AS first_seen_at, greatest(last_seen_at, latest) AS last_seen_at,
    coalesce(created_at, TIMESTAMPTZ '2026-06-15 03:00:00+00') AS created_at
FROM tenant_users FULL JOIN seen USING (tenant_id, user_id)
