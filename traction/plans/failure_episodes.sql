-- Stretches of failed runs per workflow, by the completed runs before them.
WITH r AS (
    SELECT DISTINCT run_id, workflowId AS workflow_id, status, isDebug, createdAt, data FROM workflow_runs
    WHERE type = 'SKILL' AND workflowId IS NOT NULL AND status IN ('COMPLETED', 'FAILED')
), n AS (
    SELECT *, count(*) FILTER (WHERE status = 'COMPLETED') OVER w AS episode, lead(createdAt) OVER w2 AS next_run, lead(status) OVER w2 AS next_status
    FROM r WINDOW w AS (PARTITION BY workflow_id ORDER BY createdAt, run_id), w2 AS (PARTITION BY workflow_id ORDER BY createdAt, run_id)
)
SELECT workflow_id, arg_min(run_id, (createdAt, run_id)) AS first_run_id, (min({'a': createdAt, 'r': run_id, 'c': data.company.id})).c AS company_id,
       count(*)::BIGINT AS failed_runs, count(*) FILTER (WHERE NOT isDebug)::BIGINT AS production_failures,
       min(createdAt) AS first_failure, max(createdAt) AS last_failure, max(next_run) FILTER (WHERE next_status = 'COMPLETED') AS recovered_at
FROM n WHERE status = 'FAILED'
GROUP BY workflow_id, episode
