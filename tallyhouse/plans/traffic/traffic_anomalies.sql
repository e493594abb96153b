WITH counts AS (
    SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n
    FROM events_hot
    GROUP BY ALL
), calendar AS (
    SELECT tenant_id,
        CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
            AS event_date
    FROM counts
    GROUP BY tenant_id
), daily AS (
    SELECT tenant_id, event_date, coalesce(n, 0) AS event_count
    FROM calendar LEFT JOIN counts USING (tenant_id, event_date)
), judged AS (
    SELECT d.*, sum(b.event_count) AS total,
        28 * d.event_count - total AS distance,
        28 * sum(b.event_count * b.event_count) - total * total AS spread
    FROM daily d JOIN daily b
        ON b.tenant_id = d.tenant_id AND b.event_date BETWEEN d.event_date - 28 AND d.event_date - 1
    GROUP BY d.tenant_id, d.event_date, d.event_count
    HAVING count(*) = 28
)
SELECT tenant_id, event_date, event_count, total / 28 AS baseline_mean,
    sqrt(spread) / 28 AS baseline_stddev, distance / sqrt(spread) AS z_score
FROM judged
WHERE spread > 0 AND distance * distance > 9 * spread
