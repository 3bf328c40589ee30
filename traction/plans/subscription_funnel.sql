-- Signups, subscriptions by product, active and flagged in production.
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
),
counts AS (
    SELECT count(*) FILTER (WHERE true)::BIGINT AS s1,
           count(*) FILTER (WHERE has_subscription)::BIGINT AS s2,
           count(*) FILTER (WHERE has_builder)::BIGINT AS s3,
           count(*) FILTER (WHERE has_addon)::BIGINT AS s4,
           count(*) FILTER (WHERE has_active_subscription)::BIGINT AS s5,
           count(*) FILTER (WHERE coalesce(in_production, false))::BIGINT AS s6
    FROM features
),
stages AS (
    SELECT 1 AS stage_order, 'signup' AS stage, s1 AS accounts, NULL::BIGINT AS prev, s1 AS first FROM counts
    UNION ALL SELECT 2 AS stage_order, 'any_subscription' AS stage, s2 AS accounts, s1 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 3 AS stage_order, 'builder' AS stage, s3 AS accounts, s2 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 4 AS stage_order, 'addon' AS stage, s4 AS accounts, s3 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 5 AS stage_order, 'active' AS stage, s5 AS accounts, s4 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 6 AS stage_order, 'in_production' AS stage, s6 AS accounts, s5 AS prev, s1 AS first FROM counts
)
SELECT stage_order::INTEGER AS stage_order, stage, accounts, round_even(coalesce(accounts / NULLIF(first, 0) * 100.0, 0.0) * 10, 0) / 10 AS pct_of_signups
FROM stages
