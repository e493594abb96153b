SELECT event_name, member.key AS property_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS event_count, count(DISTINCT tenant_id) AS tenant_count
FROM (FROM events_hot WHERE json_type(properties) = 'OBJECT'), json_each(properties) AS member
GROUP BY ALL
