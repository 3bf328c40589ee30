-- Per-workflow node-run summary since 2025-11-15, one row per node run id.
WITH r AS (
    SELECT DISTINCT node_run_id, Node.workflowId AS workflow_id, Node.nodeTypeId AS node_type_id,
           type, createdAt
    FROM node_runs
    WHERE createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
)
SELECT workflow_id,
       count(*)::BIGINT AS total_node_executions,
       count(*) FILTER (WHERE type = 'SUCCESS')::BIGINT AS success_count,
       count(*) FILTER (WHERE type = 'FAILED')::BIGINT AS failed_count,
       count(DISTINCT node_type_id)::BIGINT AS node_type_count,
       coalesce(bool_or(node_type_id = 21), false) AS has_ai_agent,
       min(createdAt) AS first_node_exec,
       max(createdAt) AS last_node_exec
FROM r
GROUP BY workflow_id
