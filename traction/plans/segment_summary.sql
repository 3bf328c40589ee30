-- Subscription and production shares and the environment split of unsubscribed accounts.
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
    SELECT count(*) AS n, count(*) FILTER (WHERE has_subscription) AS subscribed,
           count(*) FILTER (WHERE has_active_subscription) AS active,
           count(*) FILTER (WHERE has_trialing) AS trialing, count(*) FILTER (WHERE has_prod_channel) AS production
    FROM features
), u AS (SELECT count(*) AS n FROM features WHERE NOT has_subscription)
SELECT 'share' AS section, 'subscribed' AS measure, subscribed::BIGINT AS accounts,
       coalesce(subscribed / NULLIF(n, 0) * 100.0, 0.0) AS pct FROM k
UNION ALL SELECT 'share', 'active', active, coalesce(active / NULLIF(n, 0) * 100.0, 0.0) FROM k
UNION ALL SELECT 'share', 'trialing', trialing, coalesce(trialing / NULLIF(n, 0) * 100.0, 0.0) FROM k
UNION ALL SELECT 'share', 'production', production, coalesce(production / NULLIF(n, 0) * 100.0, 0.0) FROM k
UNION ALL SELECT 'unsubscribed_environment', environment, count(*)::BIGINT,
                 coalesce(count(*) / NULLIF((SELECT n FROM u), 0) * 100.0, 0.0)
          FROM features WHERE NOT has_subscription AND environment IS NOT NULL GROUP BY environment
