WITH daily AS (
    SELECT tenant_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
        count(DISTINCT user_id) AS dau
    FROM events_hot
    GROUP BY ALL
), framed AS (
    SELECT *, CAST(sum(dau) OVER recent AS BIGINT) AS total, count(*) OVER recent AS n
    FROM daily
    WINDOW recent AS (PARTITION BY tenant_id ORDER BY event_date ROWS 6 PRECEDING)
)
SELECT tenant_id, event_date, dau,
    CAST((20 * total + n) // (2 * n) * 0.1 AS DECIMAL(20, 1)) AS dau_7day_avg
FROM framed
ORDER BY tenant_id, event_date DESC
