WITH members AS (
    SELECT tenant_id, user_id, CAST(first_seen_at AT TIME ZONE 'UTC' AS DATE) AS day0
    FROM tenant_users
    WHERE first_seen_at IS NOT NULL
), flagged AS (
    SELECT tenant_id, CAST(date_trunc('week', day0) AS DATE) AS cohort_week,
        EXISTS (
            FROM events_hot e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 1
        ) AS ret1,
        EXISTS (
            FROM events_hot e
            WHERE e.tenant_id = u.tenant_id AND e.user_id = u.user_id
                AND CAST(e.event_time AT TIME ZONE 'UTC' AS DATE) = u.day0 + 7
        ) AS ret7
    FROM members u
), cohorts AS (
    SELECT tenant_id, cohort_week, count(*) AS cohort_size,
        count(*) FILTER (ret1) AS ret1,
        count(*) FILTER (ret7) AS ret7
    FROM flagged
    GROUP BY tenant_id, cohort_week
)
SELECT tenant_id, name AS tenant_name, cohort_week, cohort_size, ret1, ret7
FROM cohorts JOIN tenants USING (tenant_id)
ORDER BY cohort_week DESC, tenant_id
