-- Overview figures over the default signup range.
WITH bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
),
wallet AS (
    SELECT company_id,
           bool_or(coalesce(total_used > 0, false)) AS used_conversations,
           bool_or(coalesce(total_used > free_conversations, false)) AS exceeded_free_tier,
           sum(total_used) AS total_used, sum(free_conversations)::BIGINT AS free_conversations
    FROM credit_wallets WHERE company_id IS NOT NULL GROUP BY company_id
),
paid AS (
    SELECT company_id, true AS actually_paid, sum(amount_paid) AS total_paid
    FROM (SELECT DISTINCT id, company_id, amount_paid FROM invoices
          WHERE company_id IS NOT NULL AND amount_paid > 0)
    GROUP BY company_id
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
tmpl AS (
    SELECT company_id, count(*)::BIGINT AS total_events,
           count(*) FILTER (WHERE action = 'CREATE')::BIGINT AS created_templates,
           count(*) FILTER (WHERE action = 'UPDATE')::BIGINT AS updated_templates,
           count(*) FILTER (WHERE action = 'DELETE')::BIGINT AS deleted_templates
    FROM (SELECT DISTINCT event_id, company_id, action FROM template_events WHERE company_id IS NOT NULL)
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
           coalesce(wallet.used_conversations, false) AS used_conversations,
           coalesce(wallet.exceeded_free_tier, false) AS exceeded_free_tier,
           coalesce(wallet.total_used, 0) AS total_used,
           coalesce(wallet.free_conversations, 0)::BIGINT AS free_conversations,
           coalesce(paid.actually_paid, false) AS actually_paid,
           coalesce(paid.total_paid, 0) AS total_paid,
           coalesce(subs.has_subscription, false) AS has_subscription,
           coalesce(subs.has_active_subscription, false) AS has_active_subscription,
           coalesce(subs.has_trialing, false) AS has_trialing,
           coalesce(subs.has_builder, false) AS has_builder,
           coalesce(subs.builder_active, false) AS builder_active,
           coalesce(subs.has_addon, false) AS has_addon,
           coalesce(subs.addon_active, false) AS addon_active,
           coalesce(subs.addon_trialing, false) AS addon_trialing,
           coalesce(tmpl.total_events, 0)::BIGINT AS total_events,
           coalesce(tmpl.created_templates, 0)::BIGINT AS created_templates,
           coalesce(tmpl.updated_templates, 0)::BIGINT AS updated_templates,
           coalesce(tmpl.deleted_templates, 0)::BIGINT AS deleted_templates,
           coalesce(tmpl.created_templates, 0) > 0 AS has_template_usage
    FROM companies c
    LEFT JOIN bot USING (company_id)
    LEFT JOIN wallet USING (company_id)
    LEFT JOIN paid USING (company_id)
    LEFT JOIN subs USING (company_id)
    LEFT JOIN tmpl USING (company_id)
    WHERE c.created_at >= (SELECT greatest(min(created_at), TIMESTAMPTZ '2025-09-01 00:00:00+00') FROM companies)
      AND c.created_at <= (SELECT max(created_at) FROM companies)
),
r AS (
    SELECT greatest(min(created_at), TIMESTAMPTZ '2025-09-01 00:00:00+00') AS lo, max(created_at) AS hi FROM companies
), n AS (SELECT count(*) AS n FROM features)
SELECT 'signups' AS metric, n::DOUBLE AS value, NULL::DOUBLE AS pct_of_signups FROM n
UNION ALL SELECT 'signups_per_day', n / greatest(1, floor((epoch_us(hi) - epoch_us(lo)) / 86400000000.0)), NULL FROM n, r
UNION ALL SELECT 'has_bot', (SELECT count(*) FILTER (WHERE has_bot) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_bot) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'has_prod_channel', (SELECT count(*) FILTER (WHERE has_prod_channel) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_prod_channel) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'used_conversations', (SELECT count(*) FILTER (WHERE used_conversations) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE used_conversations) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'exceeded_free_tier', (SELECT count(*) FILTER (WHERE exceeded_free_tier) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE exceeded_free_tier) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'actually_paid', (SELECT count(*) FILTER (WHERE actually_paid) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE actually_paid) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'has_subscription', (SELECT count(*) FILTER (WHERE has_subscription) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_subscription) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'has_builder', (SELECT count(*) FILTER (WHERE has_builder) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_builder) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'has_addon', (SELECT count(*) FILTER (WHERE has_addon) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_addon) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'addon_active', (SELECT count(*) FILTER (WHERE addon_active) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE addon_active) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
UNION ALL SELECT 'has_template_usage', (SELECT count(*) FILTER (WHERE has_template_usage) FROM features)::DOUBLE, coalesce((SELECT count(*) FILTER (WHERE has_template_usage) FROM features) / NULLIF(n, 0) * 100.0, 0.0) FROM n
