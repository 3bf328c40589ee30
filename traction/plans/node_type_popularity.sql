-- Node-type groups ranked by accounts using them, 'other' last.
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
), totals AS (
    SELECT g AS node_group, sum(n)::BIGINT AS total_nodes FROM labelled GROUP BY g
), using_ AS (
    SELECT g AS node_group, count(DISTINCT l.company_id)::BIGINT AS accounts_using
    FROM labelled l JOIN companies c ON l.company_id = c.company_id GROUP BY g
), j AS (
    SELECT t.node_group, t.total_nodes, coalesce(u.accounts_using, 0)::BIGINT AS accounts_using
    FROM totals t LEFT JOIN using_ u USING (node_group)
)
SELECT node_group, total_nodes, accounts_using,
       row_number() OVER (ORDER BY node_group = 'other', accounts_using DESC, node_group)::INTEGER AS rank
FROM j
