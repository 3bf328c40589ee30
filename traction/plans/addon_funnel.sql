-- Add-on funnel: started, trialing, created a template, paying.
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
    LEFT JOIN subs USING (company_id)
    LEFT JOIN tmpl USING (company_id)
),
counts AS (
    SELECT count(*) FILTER (WHERE has_addon)::BIGINT AS s1,
           count(*) FILTER (WHERE addon_trialing)::BIGINT AS s2,
           count(*) FILTER (WHERE has_template_usage)::BIGINT AS s3,
           count(*) FILTER (WHERE addon_active)::BIGINT AS s4
    FROM features
),
stages AS (
    SELECT 1 AS stage_order, 'started' AS stage, s1 AS accounts, NULL::BIGINT AS prev, s1 AS first FROM counts
    UNION ALL SELECT 2 AS stage_order, 'trialing' AS stage, s2 AS accounts, s1 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 3 AS stage_order, 'created_template' AS stage, s3 AS accounts, s2 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 4 AS stage_order, 'paid' AS stage, s4 AS accounts, s3 AS prev, s1 AS first FROM counts
)
SELECT stage_order::INTEGER AS stage_order, stage, accounts, coalesce(accounts / NULLIF(first, 0) * 100.0, 0.0) AS pct_of_started
FROM stages
