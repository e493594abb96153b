WITH taken AS (
    SELECT tenant_id, user_id, list(DISTINCT event_name) AS steps FROM events_hot GROUP BY ALL
)
SELECT tenant_id, count(*) AS stage1,
    count(*) FILTER (list_contains(steps, 'add_to_cart')) AS stage2,
    count(*) FILTER (list_has_all(steps, ['add_to_cart', 'purchase'])) AS stage3
FROM taken
WHERE list_contains(steps, 'signup')
GROUP BY tenant_id
