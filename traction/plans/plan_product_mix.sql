-- Accounts by plan class, product and add-on status.
WITH subs AS (
    SELECT company_id, true AS has_subscription,
           bool_or(status = 'ACTIVE') AS has_active_subscription,
           bool_or(status = 'TRIALING') AS has_trialing,
           bool_or(contains(lower(product_name), 'brain')) AS has_builder,
           bool_or(contains(lower(product_name), 'brain') AND status = 'ACTIVE') AS builder_active,
           bool_or(contains(lower(product_name), 'connect')) AS has_addon,
           bool_or(contains(lower(product_name), 'connect') AND status = 'ACTIVE') AS addon_active,
           bool_or(contains(lower(product_name), 'connect') AND status = 'TRIALING') AS addon_trialing
    FROM subscriptions WHERE company_id IS NOT NULL GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(subs.has_subscription, false) AS has_subscription,
           coalesce(subs.has_active_subscription, false) AS has_active_subscription,
           coalesce(subs.has_trialing, false) AS has_trialing,
           coalesce(subs.has_builder, false) AS has_builder,
           coalesce(subs.builder_active, false) AS builder_active,
           coalesce(subs.has_addon, false) AS has_addon,
           coalesce(subs.addon_active, false) AS addon_active,
           coalesce(subs.addon_trialing, false) AS addon_trialing
    FROM companies c
    LEFT JOIN subs USING (company_id)
)
SELECT 'plan' AS dimension, 'self_service' AS value, count(*) FILTER (WHERE plan = 'SELF_SERVICE')::BIGINT AS accounts FROM features
UNION ALL SELECT 'plan', 'enterprise', count(*) FILTER (WHERE plan = 'ENTERPRISE') FROM features
UNION ALL SELECT 'plan', 'other', count(*) FILTER (WHERE NOT coalesce(plan IN ('SELF_SERVICE', 'ENTERPRISE'), false)) FROM features
UNION ALL SELECT 'product', 'builder', count(*) FILTER (WHERE has_builder) FROM features
UNION ALL SELECT 'product', 'addon', count(*) FILTER (WHERE has_addon) FROM features
UNION ALL SELECT 'addon_status', 'active', count(*) FILTER (WHERE addon_active) FROM features
UNION ALL SELECT 'addon_status', 'trialing', count(*) FILTER (WHERE addon_trialing) FROM features
