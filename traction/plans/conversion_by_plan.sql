-- Per plan: accounts, subscribed, active, in production and rates.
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
bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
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
           coalesce(bot.has_bot, false) AS has_bot,
           coalesce(bot.has_prod_channel, false) AS has_prod_channel,
           coalesce(bot.bot_count, 0)::BIGINT AS bot_count
    FROM companies c
    LEFT JOIN subs USING (company_id)
    LEFT JOIN bot USING (company_id)
),
k AS (
    SELECT plan, count(*)::BIGINT AS total, count(*) FILTER (WHERE has_subscription)::BIGINT AS subscribed,
           count(*) FILTER (WHERE has_active_subscription)::BIGINT AS active,
           count(*) FILTER (WHERE has_prod_channel)::BIGINT AS in_production
    FROM features WHERE plan IS NOT NULL GROUP BY plan
)
SELECT plan, total, subscribed, active, in_production, round_even(coalesce(subscribed / NULLIF(total, 0) * 100.0, 0.0) * 10, 0) / 10 AS subscribed_pct,
       round_even(coalesce(active / NULLIF(total, 0) * 100.0, 0.0) * 10, 0) / 10 AS active_pct, round_even(coalesce(in_production / NULLIF(total, 0) * 100.0, 0.0) * 10, 0) / 10 AS production_pct
FROM k
