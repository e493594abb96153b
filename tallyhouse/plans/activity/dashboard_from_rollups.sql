WITH counted AS (
    SELECT tenant_id, user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
        CAST(CASE WHEN event_name = 'purchase' THEN properties ->> 'amount' END AS DECIMAL(38, 6))
            AS amount
    FROM events_hot
    WHERE ingested_at < TIMESTAMPTZ '2026-06-15 01:00:00+00'
), daily AS (
    SELECT tenant_id, event_date,
        count(*) AS event_count,
        count(DISTINCT user_id) AS dau,
        count(amount) AS purchase_count,
        count(DISTINCT user_id) FILTER (amount IS NOT NULL) AS unique_buyers,
        CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(38, 2)) AS total_revenue
    FROM counted
    GROUP BY ALL
), framed AS (
    SELECT *, CAST(sum(dau) OVER recent AS BIGINT) AS total, count(*) OVER recent AS n
    FROM daily
    WINDOW recent AS (PARTITION BY tenant_id ORDER BY event_date ROWS 6 PRECEDING)
)
SELECT tenant_id, event_date, event_count, dau,
    CAST((20 * total + n) // (2 * n) * 0.1 AS DECIMAL(20, 1)) AS dau_7day_avg,
    purchase_count, unique_buyers, total_revenue
FROM framed
ORDER BY tenant_id, event_date DESC
