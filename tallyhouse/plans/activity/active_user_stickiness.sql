WITH visits AS (
    SELECT DISTINCT tenant_id, user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS visit_date
    FROM events_hot
), counts AS (
    SELECT tenant_id, event_date,
        count(DISTINCT user_id) FILTER (visit_date = event_date) AS dau,
        count(DISTINCT user_id) FILTER (visit_date > event_date - 7) AS wau,
        count(DISTINCT user_id) AS mau
    FROM (SELECT DISTINCT tenant_id, visit_date AS event_date FROM visits)
    JOIN visits USING (tenant_id)
    WHERE visit_date BETWEEN event_date - 29 AND event_date
    GROUP BY ALL
)
SELECT *, CAST((20000 * dau + mau) // (2 * mau) * 0.01 AS DECIMAL(5, 2)) AS stickiness_pct
FROM counts
