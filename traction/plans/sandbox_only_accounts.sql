-- Accounts with a sandbox run and no production run.
WITH r AS (
    SELECT data.company.id AS company_id, isDebug FROM workflow_runs
    WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL
)
SELECT company_id FROM companies
WHERE company_id IN (SELECT company_id FROM r WHERE isDebug)
  AND company_id NOT IN (SELECT company_id FROM r WHERE NOT isDebug)
