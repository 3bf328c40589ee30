-- Per-workflow builder-edit summary since 2025-11-15, one row per activity id.
WITH e AS (
    SELECT DISTINCT activity_id, workflowId, userOperation, "user", nodeTypeId, createdAt
    FROM builder_activity
    WHERE createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
)
SELECT workflowId AS workflow_id,
       count(*)::BIGINT AS total_actions,
       count(*) FILTER (WHERE userOperation = 'CREATE_NODE')::BIGINT AS create_node,
       count(*) FILTER (WHERE userOperation = 'UPDATE_NODE')::BIGINT AS update_node,
       count(*) FILTER (WHERE userOperation = 'DELETE_NODE')::BIGINT AS delete_node,
       count(DISTINCT "user")::BIGINT AS user_count,
       count(DISTINCT nodeTypeId)::BIGINT AS node_type_count,
       min(createdAt) AS first_activity,
       max(createdAt) AS last_activity
FROM e
GROUP BY workflowId
