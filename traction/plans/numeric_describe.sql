-- Summary statistics of runs and workflows per account and wallet usage.
WITH e AS (
    SELECT data.company.id AS company_id, count(*) AS total_executions, count(DISTINCT workflowId) AS workflow_count
    FROM (SELECT DISTINCT run_id, workflowId, data FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
    GROUP BY 1
), v AS (
    SELECT 'total_executions' AS measure, total_executions::DOUBLE AS value FROM e
    UNION ALL SELECT 'workflow_count', workflow_count::DOUBLE FROM e
    UNION ALL SELECT 'total_used', total_used::DOUBLE FROM credit_wallets
)
SELECT measure, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM v GROUP BY measure
