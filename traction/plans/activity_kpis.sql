-- Subscribers, self-service, production, runners and their shares.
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
exec AS (
    SELECT company_id,
           count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
           count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
           min(createdAt) AS first_execution
    FROM (SELECT DISTINCT run_id, data.company.id AS company_id, isDebug, createdAt FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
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
           coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
           coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
           coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
           coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
           coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
           exec.first_execution
    FROM companies c
    LEFT JOIN subs USING (company_id)
    LEFT JOIN exec USING (company_id)
),
k AS (
    SELECT count(*)::BIGINT AS accounts,
           count(*) FILTER (WHERE has_subscription)::BIGINT AS with_subscription,
           count(*) FILTER (WHERE plan = 'SELF_SERVICE')::BIGINT AS self_service,
           count(*) FILTER (WHERE in_production)::BIGINT AS flagged_in_production,
           count(*) FILTER (WHERE has_workflow)::BIGINT AS with_runs,
           count(*) FILTER (WHERE has_sandbox AND NOT has_prod_exec)::BIGINT AS sandbox_only,
           count(*) FILTER (WHERE has_prod_exec)::BIGINT AS went_to_production
    FROM features
)
SELECT *, coalesce(went_to_production / NULLIF(with_runs, 0) * 100.0, 0.0) AS production_rate,
       coalesce(sandbox_only / NULLIF(with_runs, 0) * 100.0, 0.0) AS sandbox_only_rate
FROM k
