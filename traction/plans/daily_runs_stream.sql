-- Per-account daily counts of SKILL runs, one row per run id, by UTC date.
WITH runs AS (
    SELECT DISTINCT run_id, isDebug, status, createdAt, data.company.id AS company_id
    FROM workflow_runs
    WHERE type = 'SKILL' AND data.company.id IS NOT NULL
)
SELECT company_id, CAST(timezone('UTC', createdAt) AS DATE) AS run_date,
       count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_runs,
       count(*) FILTER (WHERE NOT isDebug)::BIGINT AS production_runs,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_runs
FROM runs
GROUP BY 1, 2
