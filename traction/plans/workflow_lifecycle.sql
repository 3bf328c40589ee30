-- First time of each stage of every edited workflow, its furthest stage and idle days.
WITH e AS (
    SELECT workflowId AS workflow_id, count(*)::BIGINT AS edits, count(DISTINCT lower("user"))::BIGINT AS editors,
           min(createdAt) AS first_edit, min(createdAt) FILTER (WHERE userOperation = 'PUBLISH_WORKFLOW') AS first_publish,
           max(createdAt) AS last_edit
    FROM (SELECT DISTINCT * FROM builder_activity) WHERE workflowId IS NOT NULL GROUP BY 1
), r AS (
    SELECT workflowId AS workflow_id, min(createdAt) FILTER (WHERE isDebug) AS first_sandbox_run,
           min(createdAt) FILTER (WHERE NOT isDebug) AS first_production_run, max(createdAt) AS last_run
    FROM workflow_runs WHERE type = 'SKILL' GROUP BY 1
), n AS (
    SELECT workflowId AS workflow_id, companyId AS company_id FROM workflow_nodes WHERE companyId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workflowId ORDER BY createdAt, id) = 1
)
SELECT workflow_id, n.company_id, edits, editors, first_edit, first_publish, first_sandbox_run, first_production_run,
       CASE WHEN first_production_run IS NOT NULL THEN 'production' WHEN first_sandbox_run IS NOT NULL THEN 'sandbox'
            WHEN first_publish IS NOT NULL THEN 'published' ELSE 'edited' END AS furthest_stage,
       (DATE '2026-03-01' - CAST(timezone('UTC', greatest(last_edit, last_run)) AS DATE))::INTEGER AS idle_days
FROM e LEFT JOIN r USING (workflow_id) LEFT JOIN n USING (workflow_id)
