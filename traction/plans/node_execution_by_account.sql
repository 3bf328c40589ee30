-- Node runs since 2025-11-15 attributed to accounts through the workflow map.
WITH wmap AS (
    SELECT workflowId AS workflow_id,
           first(data.company.id ORDER BY createdAt, run_id) AS company_id
    FROM workflow_runs
    WHERE type = 'SKILL' AND workflowId IS NOT NULL
      AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
    GROUP BY workflowId
), r AS (
    SELECT DISTINCT node_run_id, Node.workflowId AS workflow_id, Node.nodeTypeId AS node_type_id, type, createdAt
    FROM node_runs
    WHERE createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
)
SELECT m.company_id,
       count(*)::BIGINT AS total_node_executions,
       count(*) FILTER (WHERE type = 'SUCCESS')::BIGINT AS success_count,
       count(*) FILTER (WHERE type = 'FAILED')::BIGINT AS failed_count,
       count(DISTINCT r.workflow_id)::BIGINT AS workflow_count,
       count(DISTINCT node_type_id)::BIGINT AS node_type_count,
       coalesce(bool_or(node_type_id = 21), false) AS has_ai_agent,
       min(createdAt) AS first_node_exec,
       max(createdAt) AS last_node_exec
FROM r JOIN wmap m ON r.workflow_id = m.workflow_id
WHERE m.company_id IS NOT NULL
GROUP BY m.company_id
