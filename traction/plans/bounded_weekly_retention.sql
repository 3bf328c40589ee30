-- Share of eligible accounts active during each week after signup.
WITH s AS (
    SELECT DISTINCT c.company_id,
           floor((CAST(timezone('UTC', a.started_at) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE)) / 7)::INTEGER AS week
    FROM app_sessions a JOIN companies c ON a.company_id = c.company_id
), per_account AS (
    SELECT c.company_id, (DATE '2026-03-01' - CAST(timezone('UTC', c.created_at) AS DATE)) AS age,
           coalesce(list(s.week) FILTER (WHERE s.week BETWEEN 0 AND 8), []) AS weeks
    FROM companies c LEFT JOIN s USING (company_id)
    GROUP BY c.company_id, c.created_at
), w AS (
SELECT 0 AS week, count(*) FILTER (WHERE age >= 7)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 7 AND list_contains(weeks, 0))::BIGINT AS active FROM per_account
UNION ALL SELECT 1 AS week, count(*) FILTER (WHERE age >= 14)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 14 AND list_contains(weeks, 1))::BIGINT AS active FROM per_account
UNION ALL SELECT 2 AS week, count(*) FILTER (WHERE age >= 21)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 21 AND list_contains(weeks, 2))::BIGINT AS active FROM per_account
UNION ALL SELECT 3 AS week, count(*) FILTER (WHERE age >= 28)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 28 AND list_contains(weeks, 3))::BIGINT AS active FROM per_account
UNION ALL SELECT 4 AS week, count(*) FILTER (WHERE age >= 35)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 35 AND list_contains(weeks, 4))::BIGINT AS active FROM per_account
UNION ALL SELECT 5 AS week, count(*) FILTER (WHERE age >= 42)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 42 AND list_contains(weeks, 5))::BIGINT AS active FROM per_account
UNION ALL SELECT 6 AS week, count(*) FILTER (WHERE age >= 49)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 49 AND list_contains(weeks, 6))::BIGINT AS active FROM per_account
UNION ALL SELECT 7 AS week, count(*) FILTER (WHERE age >= 56)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 56 AND list_contains(weeks, 7))::BIGINT AS active FROM per_account
UNION ALL SELECT 8 AS week, count(*) FILTER (WHERE age >= 63)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 63 AND list_contains(weeks, 8))::BIGINT AS active FROM per_account
)
SELECT week::INTEGER AS week, eligible, active, active / NULLIF(eligible, 0) * 100.0 AS active_pct FROM w
