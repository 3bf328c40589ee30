-- Node-type groups, live node total and whether each account built any.
WITH usage AS (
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
)
SELECT c.company_id, coalesce(per.node_groups, []) AS node_groups, coalesce(per.total, 0)::BIGINT AS total_nodes_created,
       coalesce(per.total, 0) > 0 AS created_node
FROM companies c LEFT JOIN per USING (company_id)
