-- Builder edits since 2025-11-15 attributed to accounts through the workflow map.
WITH wmap AS (
    SELECT workflowId AS workflow_id,
           first(data.company.id ORDER BY createdAt, run_id) AS company_id
    FROM workflow_runs
    WHERE type = 'SKILL' AND workflowId IS NOT NULL
      AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
    GROUP BY workflowId
), e AS (
    SELECT DISTINCT activity_id, workflowId, userOperation, "user", nodeTypeId, createdAt
    FROM builder_activity
    WHERE createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
)
SELECT m.company_id,
       count(*)::BIGINT AS total_actions,
       count(*) FILTER (WHERE userOperation = 'CREATE_NODE')::BIGINT AS create_node,
       count(*) FILTER (WHERE userOperation = 'UPDATE_NODE')::BIGINT AS update_node,
       count(*) FILTER (WHERE userOperation = 'DELETE_NODE')::BIGINT AS delete_node,
       count(DISTINCT e.workflowId)::BIGINT AS workflow_count,
       count(DISTINCT "user")::BIGINT AS user_count,
       count(DISTINCT nodeTypeId)::BIGINT AS node_type_count,
       min(createdAt) AS first_activity,
       max(createdAt) AS last_activity
FROM e JOIN wmap m ON e.workflowId = m.workflow_id
WHERE m.company_id IS NOT NULL
GROUP BY m.company_id
