-- Weighted edges of the account journey flow; zero edges dropped.
WITH exec AS (
    SELECT company_id,
           count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
           count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
           min(createdAt) AS first_execution
    FROM (SELECT DISTINCT run_id, data.company.id AS company_id, isDebug, createdAt FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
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
           coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
           coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
           coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
           coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
           coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
           exec.first_execution,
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
    LEFT JOIN exec USING (company_id)
    LEFT JOIN subs USING (company_id)
    LEFT JOIN tmpl USING (company_id)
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
),
ranks AS (
    SELECT node_group, row_number() OVER (ORDER BY node_group = 'other', accounts_using DESC, node_group) AS rank
    FROM (
        SELECT l.g AS node_group, count(DISTINCT l.company_id) FILTER (WHERE c.company_id IS NOT NULL) AS accounts_using
        FROM labelled l LEFT JOIN companies c ON l.company_id = c.company_id
        GROUP BY l.g
    )
), primary_ AS (
    SELECT l.company_id, arg_min(r.node_group, r.rank) AS primary_group
    FROM (SELECT DISTINCT company_id, g FROM labelled) l JOIN ranks r ON l.g = r.node_group
    GROUP BY l.company_id
), states AS (
    SELECT f.company_id, coalesce(per.total, 0) > 0 AS created_node,
           CASE WHEN coalesce(per.total, 0) > 0 THEN p.primary_group END AS primary_group,
           CASE WHEN has_workflow AND has_addon THEN 'both' WHEN has_workflow THEN 'workflows_only'
                WHEN has_addon THEN 'addon_only' ELSE 'none' END AS product_class,
           has_sandbox, has_prod_exec, has_template_usage, addon_active
    FROM features f LEFT JOIN per USING (company_id) LEFT JOIN primary_ p USING (company_id)
),
edges AS (
    SELECT 'signups' AS source, 'created_node' AS target, count(*) FILTER (WHERE created_node) AS accounts FROM states
    UNION ALL SELECT 'signups' AS source, 'no_node' AS target, count(*) FILTER (WHERE NOT created_node) AS accounts FROM states
    UNION ALL SELECT 'no_node' AS source, 'workflows_only' AS target, count(*) FILTER (WHERE NOT created_node AND product_class = 'workflows_only') AS accounts FROM states
    UNION ALL SELECT 'no_node' AS source, 'addon_only' AS target, count(*) FILTER (WHERE NOT created_node AND product_class = 'addon_only') AS accounts FROM states
    UNION ALL SELECT 'no_node' AS source, 'both' AS target, count(*) FILTER (WHERE NOT created_node AND product_class = 'both') AS accounts FROM states
    UNION ALL SELECT 'no_node' AS source, 'no_further_action' AS target, count(*) FILTER (WHERE NOT created_node AND product_class = 'none') AS accounts FROM states
    UNION ALL SELECT 'workflows_only' AS source, 'sandbox' AS target, count(*) FILTER (WHERE product_class = 'workflows_only' AND has_sandbox) AS accounts FROM states
    UNION ALL SELECT 'workflows_only' AS source, 'dropped' AS target, count(*) FILTER (WHERE product_class = 'workflows_only' AND NOT has_sandbox) AS accounts FROM states
    UNION ALL SELECT 'addon_only' AS source, 'templates' AS target, count(*) FILTER (WHERE product_class = 'addon_only' AND has_template_usage) AS accounts FROM states
    UNION ALL SELECT 'addon_only' AS source, 'dropped' AS target, count(*) FILTER (WHERE product_class = 'addon_only' AND NOT has_template_usage) AS accounts FROM states
    UNION ALL SELECT 'both' AS source, 'sandbox' AS target, count(*) FILTER (WHERE product_class = 'both' AND has_sandbox) AS accounts FROM states
    UNION ALL SELECT 'both' AS source, 'templates' AS target, count(*) FILTER (WHERE product_class = 'both' AND has_template_usage) AS accounts FROM states
    UNION ALL SELECT 'sandbox' AS source, 'production' AS target, count(*) FILTER (WHERE has_sandbox AND has_prod_exec) AS accounts FROM states
    UNION ALL SELECT 'sandbox' AS source, 'dropped' AS target, count(*) FILTER (WHERE has_sandbox AND NOT has_prod_exec) AS accounts FROM states
    UNION ALL SELECT 'templates' AS source, 'paid_addon' AS target, count(*) FILTER (WHERE has_template_usage AND addon_active) AS accounts FROM states
    UNION ALL SELECT 'templates' AS source, 'dropped' AS target, count(*) FILTER (WHERE has_template_usage AND NOT addon_active) AS accounts FROM states
    UNION ALL SELECT 'both', 'dropped', greatest(0, count(*) FILTER (WHERE product_class = 'both') - count(*) FILTER (WHERE product_class = 'both' AND has_sandbox) - count(*) FILTER (WHERE product_class = 'both' AND has_template_usage)) FROM states
    UNION ALL SELECT 'created_node', 'group:' || primary_group, count(*) FROM states WHERE created_node GROUP BY primary_group
    UNION ALL SELECT 'group:' || primary_group, CASE WHEN product_class = 'none' THEN 'dropped' ELSE product_class END, count(*) FROM states WHERE created_node GROUP BY 1, 2
)
SELECT source, target, sum(accounts)::BIGINT AS accounts FROM edges GROUP BY source, target HAVING sum(accounts) > 0
