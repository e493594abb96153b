WITH every_row AS (
    SELECT tenant_id, user_id, event_time FROM events_hot
    UNION ALL
    SELECT tenant_id, user_id, event_time FROM events_archive
), members AS (
    SELECT tenant_id, user_id, CAST(first_seen_at AT TIME ZONE 'UTC' AS DATE) AS day0
    FROM tenant_users
    WHERE first_seen_at IS NOT NULL
), flagged AS (
    SELECT tenant_id, CAST(date_trunc('week', day0) AS DATE) AS cohort_week,
        EXISTS (
            FROM every_row e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 1
        ) AS retained_day1,
        EXISTS (
            FROM every_row e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 7
        ) AS retained_day7,
        EXISTS (
            FROM events_hot e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 1
        ) AS hot_day1,
        EXISTS (
            FROM events_hot e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 7
        ) AS hot_day7
    FROM members u
), cohorts AS (
    SELECT tenant_id, cohort_week, count(*) AS cohort_size,
        count(*) FILTER (retained_day1) AS retained_day1,
        count(*) FILTER (retained_day7) AS retained_day7,
        count(*) FILTER (hot_day1) AS hot_day1,
        count(*) FILTER (hot_day7) AS hot_day7
    FROM flagged
    GROUP BY tenant_id, cohort_week
)
SELECT * FROM cohorts
