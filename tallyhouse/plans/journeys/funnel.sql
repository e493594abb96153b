WITH taken AS (
    SELECT tenant_id, user_id, list(DISTINCT event_name) AS steps FROM events_hot GROUP BY ALL
), stages AS (
    SELECT tenant_id, name AS tenant_name,
        count(*) FILTER (list_has_all(steps, ['signup'])) AS stage1,
        count(*) FILTER (list_has_all(steps, ['signup', 'add_to_cart'])) AS stage2,
        count(*) FILTER (list_has_all(steps, ['signup', 'add_to_cart', 'purchase'])) AS stage3
    FROM tenants LEFT JOIN taken USING (tenant_id)
    GROUP BY ALL
)
SELECT *,
    CAST((2000 * stage2 + stage1) // nullif(2 * stage1, 0) * 0.1 AS DECIMAL(4, 1)) AS conv1_2,
    CAST((2000 * stage3 + stage2) // nullif(2 * stage2, 0) * 0.1 AS DECIMAL(4, 1)) AS conv2_3
FROM stages
ORDER BY stage1 DESC, tenant_id
