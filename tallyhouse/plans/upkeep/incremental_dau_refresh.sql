SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    nullif(count(DISTINCT user_id) FILTER (ingested_at < TIMESTAMPTZ '2026-06-08 01:00:00+00'), 0)
        AS old_dau,
    count(DISTINCT user_id) AS new_dau
FROM events_hot
GROUP BY ALL
HAVING old_dau IS DISTINCT FROM new_dau
