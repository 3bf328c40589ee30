-- Accounts that ran a workflow against those that did not.
WITH exec AS (
    SELECT company_id,
           count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
           count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
           min(createdAt) AS first_execution
    FROM (SELECT DISTINCT run_id, data.company.id AS company_id, isDebug, createdAt FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
    GROUP BY company_id
),
bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
),
tmpl AS (
    SELECT company_id, count(*)::BIGINT AS total_events,
           count(*) FILTER (WHERE action = 'CREATE')::BIGINT AS created_templates,
           count(*) FILTER (WHERE action = 'UPDATE')::BIGINT AS updated_templates,
           count(*) FILTER (WHERE action = 'DELETE')::BIGINT AS deleted_templates
    FROM (SELECT DISTINCT event_id, company_id, action FROM template_events WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
life AS (
    SELECT company_id, min(started_at) AS first_activity, max(started_at) AS last_activity,
           count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active, count(*)::BIGINT AS total_sessions
    FROM (SELECT DISTINCT session_id, company_id, started_at FROM app_sessions WHERE company_id IS NOT NULL)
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
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
           coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
           coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
           coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
           coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
           exec.first_execution,
           coalesce(bot.has_bot, false) AS has_bot,
           coalesce(bot.has_prod_channel, false) AS has_prod_channel,
           coalesce(bot.bot_count, 0)::BIGINT AS bot_count,
           coalesce(tmpl.total_events, 0)::BIGINT AS total_events,
           coalesce(tmpl.created_templates, 0)::BIGINT AS created_templates,
           coalesce(tmpl.updated_templates, 0)::BIGINT AS updated_templates,
           coalesce(tmpl.deleted_templates, 0)::BIGINT AS deleted_templates,
           coalesce(tmpl.created_templates, 0) > 0 AS has_template_usage,
           life.first_activity,
           life.last_activity,
           (CAST(timezone('UTC', life.first_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_first_activity,
           (CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_last_activity,
           (DATE '2026-03-01' - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_since_signup,
           coalesce(life.days_active, 0)::BIGINT AS days_active,
           coalesce(life.total_sessions, 0)::BIGINT AS total_sessions,
           coalesce(dur.total_time_minutes, 0.0) AS total_time_minutes,
           coalesce(dur.session_count, 0)::BIGINT AS session_count
    FROM companies c
    LEFT JOIN exec USING (company_id)
    LEFT JOIN bot USING (company_id)
    LEFT JOIN tmpl USING (company_id)
    LEFT JOIN life USING (company_id)
    LEFT JOIN dur USING (company_id)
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
SELECT CASE WHEN has_workflow THEN 'ran_workflow' ELSE 'no_workflow' END AS "group",
       count(*)::BIGINT AS accounts,
       avg(CAST(has_bot AS DOUBLE)) * 100.0 AS has_bot_pct,
       avg(CAST(has_prod_channel AS DOUBLE)) * 100.0 AS has_prod_channel_pct,
       avg(CAST(coalesce(per.total, 0) > 0 AS DOUBLE)) * 100.0 AS created_node_pct,
       avg(CAST(has_template_usage AS DOUBLE)) * 100.0 AS has_template_usage_pct,
       avg(CAST(days_active AS DOUBLE)) AS mean_active_days,
       avg(CAST(total_sessions AS DOUBLE)) AS mean_sessions,
       avg(total_time_minutes) AS mean_minutes
FROM features LEFT JOIN per USING (company_id)
GROUP BY 1
