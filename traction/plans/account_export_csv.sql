-- The exported rows are the account listing's rows.
WITH bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
),
subs AS (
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
paid AS (
    SELECT company_id, true AS actually_paid, sum(amount_paid) AS total_paid
    FROM (SELECT DISTINCT id, company_id, amount_paid FROM invoices
          WHERE company_id IS NOT NULL AND amount_paid > 0)
    GROUP BY company_id
),
life AS (
    SELECT company_id, min(started_at) AS first_activity, max(started_at) AS last_activity,
           count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active, count(*)::BIGINT AS total_sessions
    FROM (SELECT DISTINCT session_id, company_id, started_at FROM app_sessions WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(bot.has_bot, false) AS has_bot,
           coalesce(bot.has_prod_channel, false) AS has_prod_channel,
           coalesce(bot.bot_count, 0)::BIGINT AS bot_count,
           coalesce(subs.has_subscription, false) AS has_subscription,
           coalesce(subs.has_active_subscription, false) AS has_active_subscription,
           coalesce(subs.has_trialing, false) AS has_trialing,
           coalesce(subs.has_builder, false) AS has_builder,
           coalesce(subs.builder_active, false) AS builder_active,
           coalesce(subs.has_addon, false) AS has_addon,
           coalesce(subs.addon_active, false) AS addon_active,
           coalesce(subs.addon_trialing, false) AS addon_trialing,
           coalesce(paid.actually_paid, false) AS actually_paid,
           coalesce(paid.total_paid, 0) AS total_paid,
           life.first_activity,
           life.last_activity,
           (CAST(timezone('UTC', life.first_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_first_activity,
           (CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_last_activity,
           (DATE '2026-03-01' - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_since_signup,
           coalesce(life.days_active, 0)::BIGINT AS days_active,
           coalesce(life.total_sessions, 0)::BIGINT AS total_sessions
    FROM companies c
    LEFT JOIN bot USING (company_id)
    LEFT JOIN subs USING (company_id)
    LEFT JOIN paid USING (company_id)
    LEFT JOIN life USING (company_id)
)
SELECT f.company_id, c.company_name, f.plan, f.created_at, days_since_signup, has_bot, has_prod_channel,
       has_active_subscription, actually_paid, total_paid, days_active
FROM features f JOIN companies c USING (company_id)
