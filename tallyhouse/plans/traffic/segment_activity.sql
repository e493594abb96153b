SELECT tenant_id,
    if(json_type(metadata, '$.country') = 'VARCHAR', metadata ->> 'country', 'unknown') AS country,
    if(json_type(properties, '$.device') = 'VARCHAR', properties ->> 'device', 'unknown') AS device,
    count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM events_hot LEFT JOIN tenant_users USING (tenant_id, user_id)
GROUP BY ALL
