WITH steps AS (
    SELECT 1 AS phase, 'create_partitions' AS step, NULL AS partition_name,
        NULL AS rows_affected, 'COMPLETED' AS action
    UNION ALL
    SELECT 2, 'lifecycle_partition', strftime(event_time AT TIME ZONE 'UTC', 'events_%Y_%m'),
        count(*), 'ARCHIVED AND DROPPED'
    FROM events_hot
    WHERE event_time < TIMESTAMPTZ '2025-06-01 00:00:00+00'
    GROUP BY ALL
    UNION ALL
    SELECT 3, 'purge_dedup', 'event_dedup', count(*), 'Purged 48h'
    FROM event_dedup
    WHERE received_at < TIMESTAMPTZ '2026-06-15 03:00:00+00' - INTERVAL 48 HOURS
)
SELECT row_number() OVER (ORDER BY phase, partition_name) AS step_no, * EXCLUDE (phase)
FROM steps
ORDER BY step_no
