-- Live builder nodes per account and node type.
SELECT companyId AS company_id, nodeTypeId AS node_type_id,
       count(*)::BIGINT AS nodes_created,
       min(createdAt) AS first_node_at, max(createdAt) AS last_node_at
FROM workflow_nodes
WHERE deletedAt IS NULL AND workflowDeletedAt IS NULL AND companyId IS NOT NULL
GROUP BY companyId, nodeTypeId
