WITH latest AS (
    SELECT tenant_id,
        last(name ORDER BY requested_at, change_id) FILTER (name IS NOT NULL) AS name,
        last(plan_type ORDER BY requested_at, change_id) FILTER (plan_type IS NOT NULL) AS plan,
        last(is_active ORDER BY requested_at, change_id) FILTER (is_active IS NOT NULL) AS active,
        max(requested_at) AS changed_at
    FROM tenant_changes
    WHERE change_kind = 'update' AND coalesce(plan_type, 'free') IN ('free', 'pro', 'enterprise')
    GROUP BY tenant_id
)
SELECT tenant_id, coalesce(latest.name, tenants.name) AS name, slug,
    coalesce(plan, plan_type) AS plan_type, coalesce(active, is_active) AS is_active,
    created_at, coalesce(changed_at, updated_at) AS updated_at
FROM tenants LEFT JOIN latest USING (tenant_id)
