WITH every_row AS (
    SELECT tenant_id, user_id, event_time FROM events_hot
    UNION ALL
    SELECT tenant_id, user_id, event_time FROM events_archive
), active AS (
    SELECT DISTINCT tenant_id, user_id,
        CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week_start
    FROM every_row
), this_week AS (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY tenant_id, user_id) AS is_first
    FROM active
), week_before AS (
    SELECT tenant_id, user_id, week_start + 7 AS week_start, true AS was_active FROM active
)
SELECT tenant_id, week_start,
    count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (NOT is_first AND was_active) AS retained_users,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned_users,
    count(*) FILTER (is_first IS NULL) AS lost_users
FROM this_week FULL JOIN week_before USING (tenant_id, user_id, week_start)
WHERE week_start <= (SELECT max(week_start) FROM active)
GROUP BY ALL
