-- Per-account summary of SKILL runs since 2025-11-15, one row per run id.
WITH runs AS (
    SELECT DISTINCT run_id, workflowId, isDebug, status, createdAt,
           data.channel AS channel, data.company.id AS company_id, data.company.name AS company_name
    FROM workflow_runs
    WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
      AND data.company.id IS NOT NULL
)
SELECT company_id,
       first(company_name ORDER BY createdAt, run_id) AS company_name,
       count(*)::BIGINT AS total_executions,
       count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
       count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
       count(*) FILTER (WHERE channel = 'WHATSAPP')::BIGINT AS whatsapp_executions,
       count(*) FILTER (WHERE channel = 'WEB')::BIGINT AS web_executions,
       count(*) FILTER (WHERE status = 'COMPLETED')::BIGINT AS completed,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(DISTINCT workflowId)::BIGINT AS workflow_count,
       min(createdAt) AS first_execution,
       max(createdAt) AS last_execution,
       count(*) FILTER (WHERE isDebug) > 0 AS tested_sandbox,
       count(*) FILTER (WHERE NOT isDebug) > 0 AS went_to_prod
FROM runs
GROUP BY company_id
