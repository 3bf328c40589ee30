-- One row per account, internal ones left out, with every flag block and retention flags.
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
tmpl AS (
    SELECT company_id, count(*)::BIGINT AS total_events,
           count(*) FILTER (WHERE action = 'CREATE')::BIGINT AS created_templates,
           count(*) FILTER (WHERE action = 'UPDATE')::BIGINT AS updated_templates,
           count(*) FILTER (WHERE action = 'DELETE')::BIGINT AS deleted_templates
    FROM (SELECT DISTINCT event_id, company_id, action FROM template_events WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
exec AS (
    SELECT company_id,
           count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
           count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
           min(createdAt) AS first_execution
    FROM (SELECT DISTINCT run_id, data.company.id AS company_id, isDebug, createdAt FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
    GROUP BY company_id
),
dur AS (
    SELECT company_id,
           sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS total_time_minutes,
           count(*)::BIGINT AS session_count
    FROM (SELECT DISTINCT session_id, company_id, started_at, ended_at FROM app_sessions
          WHERE company_id IS NOT NULL)
    WHERE ended_at IS NOT NULL AND ended_at >= started_at
    GROUP BY company_id
),
life AS (
    SELECT company_id, min(started_at) AS first_activity, max(started_at) AS last_activity,
           count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active, count(*)::BIGINT AS total_sessions
    FROM (SELECT DISTINCT session_id, company_id, started_at FROM app_sessions WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
usage AS (
    SELECT companyId AS company_id, nodeTypeId AS t, count(*) AS n FROM workflow_nodes
    WHERE deletedAt IS NULL AND workflowDeletedAt IS NULL AND companyId IS NOT NULL GROUP BY 1, 2
), top AS (
    SELECT t FROM (SELECT t, sum(n) AS total FROM usage GROUP BY t) ORDER BY total DESC, t ASC LIMIT 5
), labelled AS (
    SELECT u.company_id, u.n,
           CASE WHEN top.t IS NULL THEN 'other'
                ELSE CASE u.t WHEN 3 THEN 'message' WHEN 5 THEN 'code' WHEN 14 THEN 'conditional'
                              WHEN 16 THEN 'skill' WHEN 18 THEN 'memory' ELSE CAST(u.t AS VARCHAR) END END AS g
    FROM usage u LEFT JOIN top ON u.t = top.t
), per AS (
    SELECT company_id, list_sort(list_distinct(list(g))) AS node_groups, sum(n) AS total FROM labelled GROUP BY company_id
)
SELECT c.company_id,
       c.company_name,
       c.slug,
       c.plan,
       c.email,
       c.environment,
       c.in_production,
       c.created_at,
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
       coalesce(bot.bot_count, 0)::BIGINT AS bot_count,
       coalesce(wallet.used_conversations, false) AS used_conversations,
       coalesce(wallet.exceeded_free_tier, false) AS exceeded_free_tier,
       coalesce(wallet.total_used, 0) AS total_used,
       coalesce(wallet.free_conversations, 0)::BIGINT AS free_conversations,
       coalesce(paid.actually_paid, false) AS actually_paid,
       coalesce(paid.total_paid, 0) AS total_paid,
       coalesce(tmpl.total_events, 0)::BIGINT AS total_events,
       coalesce(tmpl.created_templates, 0)::BIGINT AS created_templates,
       coalesce(tmpl.updated_templates, 0)::BIGINT AS updated_templates,
       coalesce(tmpl.deleted_templates, 0)::BIGINT AS deleted_templates,
       coalesce(tmpl.created_templates, 0) > 0 AS has_template_usage,
       coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
       coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
       coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
       coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
       coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
       coalesce(dur.total_time_minutes, 0.0) AS total_time_minutes,
       coalesce(dur.total_time_minutes / dur.session_count, 0.0) AS avg_session_minutes,
       coalesce(dur.session_count, 0)::BIGINT AS session_count,
       life.first_activity,
       life.last_activity,
       coalesce(life.days_active, 0)::BIGINT AS days_active,
       coalesce(life.total_sessions, 0)::BIGINT AS total_sessions,
       (CAST(timezone('UTC', life.first_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_first_activity,
       (CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_last_activity,
       (DATE '2026-03-01' - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_since_signup,
       coalesce(per.node_groups, []) AS node_groups,
       coalesce(per.total, 0)::BIGINT AS total_nodes_created,
       coalesce(per.total, 0) > 0 AS created_node,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 1, false) AS retained_day1,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 7, false) AS retained_week1,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 14, false) AS retained_week2,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 21, false) AS retained_week3,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 28, false) AS retained_week4,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 35, false) AS retained_week5,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 42, false) AS retained_week6,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 49, false) AS retained_week7,
       coalesce((CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) >= 56, false) AS retained_week8
FROM companies c
LEFT JOIN subs USING (company_id)
LEFT JOIN bot USING (company_id)
LEFT JOIN wallet USING (company_id)
LEFT JOIN paid USING (company_id)
LEFT JOIN tmpl USING (company_id)
LEFT JOIN exec USING (company_id)
LEFT JOIN dur USING (company_id)
LEFT JOIN life USING (company_id)
LEFT JOIN per USING (company_id)
WHERE NOT coalesce(contains(lower(c.email), '@corp.example') OR contains(lower(c.email), 'impersonate'), false)
  AND NOT coalesce(contains(lower(c.slug), 'vendorlab'), false)
  AND NOT coalesce(lower(regexp_replace(c.company_name,
        '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')) IN ('test', 'qa'), false)
