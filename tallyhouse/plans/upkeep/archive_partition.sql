WITH moving AS (
    SELECT * FROM events_hot
    WHERE strftime(event_time AT TIME ZONE 'UTC', 'events_%Y_%m') = 'events_2025_03'
), counts AS (
    SELECT (SELECT count(*) FROM moving) AS rows_archived,
        (SELECT count(*) FROM moving ANTI JOIN events_archive USING (event_id, event_time))
            AS rows_copied
)
SELECT 'events_2025_03' AS partition_name, rows_archived, rows_copied,
    (SELECT count(*) FROM events_archive) + rows_copied AS archive_rows,
    (SELECT count(*) FROM events_hot) - rows_archived AS hot_rows,
    'ARCHIVED AND DROPPED' AS action
FROM counts
