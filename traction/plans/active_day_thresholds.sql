-- Accounts with at least 1, 7, 14 and 28 distinct active days.
WITH s AS (
    SELECT company_id, count(DISTINCT CAST(timezone('UTC', started_at) AS DATE)) AS days_active
    FROM app_sessions WHERE company_id IS NOT NULL GROUP BY company_id
)
SELECT 1 AS min_active_days, count(*) FILTER (WHERE days_active >= 1)::BIGINT AS accounts FROM s
UNION ALL SELECT 7 AS min_active_days, count(*) FILTER (WHERE days_active >= 7)::BIGINT AS accounts FROM s
UNION ALL SELECT 14 AS min_active_days, count(*) FILTER (WHERE days_active >= 14)::BIGINT AS accounts FROM s
UNION ALL SELECT 28 AS min_active_days, count(*) FILTER (WHERE days_active >= 28)::BIGINT AS accounts FROM s
