-- Accounts with sessions by distinct active days in fixed ranges.
WITH life AS (
    SELECT company_id, min(started_at) AS first_activity, max(started_at) AS last_activity,
           count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active, count(*)::BIGINT AS total_sessions
    FROM (SELECT DISTINCT session_id, company_id, started_at FROM app_sessions WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           life.first_activity,
           life.last_activity,
           (CAST(timezone('UTC', life.first_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_first_activity,
           (CAST(timezone('UTC', life.last_activity) AS DATE) - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_to_last_activity,
           (DATE '2026-03-01' - CAST(timezone('UTC', c.created_at) AS DATE))::INTEGER AS days_since_signup,
           coalesce(life.days_active, 0)::BIGINT AS days_active,
           coalesce(life.total_sessions, 0)::BIGINT AS total_sessions
    FROM companies c
    LEFT JOIN life USING (company_id)
),
b AS (SELECT count(*) FILTER (WHERE days_active >= 1) AS base FROM features)
SELECT 1 AS bucket_order, '1' AS bucket, count(*) FILTER (WHERE days_active >= 1 AND days_active <= 1)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 1 AND days_active <= 1) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 2 AS bucket_order, '2-3' AS bucket, count(*) FILTER (WHERE days_active >= 2 AND days_active <= 3)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 2 AND days_active <= 3) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 3 AS bucket_order, '4-7' AS bucket, count(*) FILTER (WHERE days_active >= 4 AND days_active <= 7)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 4 AND days_active <= 7) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 4 AS bucket_order, '8-14' AS bucket, count(*) FILTER (WHERE days_active >= 8 AND days_active <= 14)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 8 AND days_active <= 14) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 5 AS bucket_order, '15-28' AS bucket, count(*) FILTER (WHERE days_active >= 15 AND days_active <= 28)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 15 AND days_active <= 28) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 6 AS bucket_order, '29-56' AS bucket, count(*) FILTER (WHERE days_active >= 29 AND days_active <= 56)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 29 AND days_active <= 56) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
UNION ALL SELECT 7 AS bucket_order, '57+' AS bucket, count(*) FILTER (WHERE days_active >= 57)::BIGINT AS accounts, coalesce(count(*) FILTER (WHERE days_active >= 57) / NULLIF((SELECT base FROM b), 0) * 100.0, 0.0) AS pct_of_active FROM features
