-- Builder over-allowance, add-on adoption, activation and not-trialing rates.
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
wallet AS (
    SELECT company_id,
           bool_or(coalesce(total_used > 0, false)) AS used_conversations,
           bool_or(coalesce(total_used > free_conversations, false)) AS exceeded_free_tier,
           sum(total_used) AS total_used, sum(free_conversations)::BIGINT AS free_conversations
    FROM credit_wallets WHERE company_id IS NOT NULL GROUP BY company_id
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
           coalesce(subs.addon_trialing, false) AS addon_trialing,
           coalesce(wallet.used_conversations, false) AS used_conversations,
           coalesce(wallet.exceeded_free_tier, false) AS exceeded_free_tier,
           coalesce(wallet.total_used, 0) AS total_used,
           coalesce(wallet.free_conversations, 0)::BIGINT AS free_conversations
    FROM companies c
    LEFT JOIN subs USING (company_id)
    LEFT JOIN wallet USING (company_id)
),
k AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE exceeded_free_tier) AS exceeded,
           count(*) FILTER (WHERE has_builder) AS builder, count(*) FILTER (WHERE has_addon) AS addon,
           count(*) FILTER (WHERE addon_active) AS active, count(*) FILTER (WHERE addon_trialing) AS trialing
    FROM features
)
SELECT coalesce(exceeded / NULLIF(builder, 0) * 100.0, 0.0) AS builder_conversion_pct,
       coalesce(addon / NULLIF(n, 0) * 100.0, 0.0) AS addon_adoption_pct,
       coalesce(active / NULLIF(addon, 0) * 100.0, 0.0) AS addon_active_pct,
       100.0 - coalesce(trialing / NULLIF(addon, 0) * 100.0, 0.0) AS not_trialing_pct
FROM k
