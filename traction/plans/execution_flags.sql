-- Sandbox and production run flags per account.
WITH exec AS (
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
           coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
           coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
           coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
           coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
           coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
           exec.first_execution
    FROM companies c
    LEFT JOIN exec USING (company_id)
)
SELECT company_id, sandbox_executions, prod_executions, has_workflow, has_sandbox, has_prod_exec
FROM features
