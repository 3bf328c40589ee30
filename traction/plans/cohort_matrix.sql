-- Cohort-by-period matrix of retention rates.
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
acc AS (
    SELECT CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS cohort_week, days_since_signup AS age, days_to_last_activity AS last FROM features
)
SELECT cohort_week, strftime(cohort_week, '%b %d') || ' - ' || strftime(cohort_week + 6, '%b %d') AS cohort_label,
       count(*)::BIGINT AS cohort_size,
       count(*) FILTER (WHERE age >= 7 AND last >= 1) / NULLIF(count(*) FILTER (WHERE age >= 7), 0) * 100.0 AS day1,
       count(*) FILTER (WHERE age >= 14 AND last >= 7) / NULLIF(count(*) FILTER (WHERE age >= 14), 0) * 100.0 AS week1,
       count(*) FILTER (WHERE age >= 21 AND last >= 14) / NULLIF(count(*) FILTER (WHERE age >= 21), 0) * 100.0 AS week2,
       count(*) FILTER (WHERE age >= 28 AND last >= 21) / NULLIF(count(*) FILTER (WHERE age >= 28), 0) * 100.0 AS week3,
       count(*) FILTER (WHERE age >= 35 AND last >= 28) / NULLIF(count(*) FILTER (WHERE age >= 35), 0) * 100.0 AS week4,
       count(*) FILTER (WHERE age >= 42 AND last >= 35) / NULLIF(count(*) FILTER (WHERE age >= 42), 0) * 100.0 AS week5,
       count(*) FILTER (WHERE age >= 49 AND last >= 42) / NULLIF(count(*) FILTER (WHERE age >= 49), 0) * 100.0 AS week6,
       count(*) FILTER (WHERE age >= 56 AND last >= 49) / NULLIF(count(*) FILTER (WHERE age >= 56), 0) * 100.0 AS week7,
       count(*) FILTER (WHERE age >= 63 AND last >= 56) / NULLIF(count(*) FILTER (WHERE age >= 63), 0) * 100.0 AS week8
FROM acc GROUP BY cohort_week
