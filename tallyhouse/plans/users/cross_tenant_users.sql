SELECT user_id, len(list(DISTINCT tenant_id)) AS t_count
FROM tenant_users
GROUP BY user_id
HAVING t_count >= 2
