-- Each workflow's account: the one named on its earliest SKILL run since 2025-11-15.
SELECT workflowId AS workflow_id,
       first(data.company.id ORDER BY createdAt, run_id) AS company_id,
       first(data.company.name ORDER BY createdAt, run_id) AS company_name
FROM workflow_runs
WHERE type = 'SKILL' AND workflowId IS NOT NULL
  AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
GROUP BY workflowId
