WITH signups AS (
    SELECT tenant_id, user_id, event_time,
        if(json_type(properties, '$.source') = 'VARCHAR', properties ->> 'source', 'unknown')
            AS channel
    FROM events_hot
    WHERE event_name = 'signup'
    QUALIFY event_id = min(event_id) OVER (PARTITION BY tenant_id, user_id, event_time)
)
SELECT tenant_id, coalesce(channel, 'no signup') AS signup_source,
    count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    coalesce(sum(CAST(properties ->> 'amount' AS DECIMAL(38, 6))), 0) AS revenue
FROM (FROM events_hot WHERE event_name = 'purchase')
ASOF LEFT JOIN signups USING (tenant_id, user_id, event_time)
GROUP BY ALL
