-- Weekly signup cohorts with eligible, retained and rate per period.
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
), curve AS (
    SELECT cohort_week, 1 AS period_order, 'day1' AS period, count(*) FILTER (WHERE age >= 7)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 7 AND last >= 1)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 2 AS period_order, 'week1' AS period, count(*) FILTER (WHERE age >= 14)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 14 AND last >= 7)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 3 AS period_order, 'week2' AS period, count(*) FILTER (WHERE age >= 21)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 21 AND last >= 14)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 4 AS period_order, 'week3' AS period, count(*) FILTER (WHERE age >= 28)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 28 AND last >= 21)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 5 AS period_order, 'week4' AS period, count(*) FILTER (WHERE age >= 35)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 35 AND last >= 28)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 6 AS period_order, 'week5' AS period, count(*) FILTER (WHERE age >= 42)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 42 AND last >= 35)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 7 AS period_order, 'week6' AS period, count(*) FILTER (WHERE age >= 49)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 49 AND last >= 42)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 8 AS period_order, 'week7' AS period, count(*) FILTER (WHERE age >= 56)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 56 AND last >= 49)::BIGINT AS retained FROM acc GROUP BY cohort_week
    UNION ALL SELECT cohort_week, 9 AS period_order, 'week8' AS period, count(*) FILTER (WHERE age >= 63)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 63 AND last >= 56)::BIGINT AS retained FROM acc GROUP BY cohort_week
), sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_size FROM acc GROUP BY cohort_week)
SELECT c.cohort_week, c.period_order::INTEGER AS period_order, c.period,
       strftime(c.cohort_week, '%b %d') || ' - ' || strftime(c.cohort_week + 6, '%b %d') AS cohort_label,
       s.cohort_size, c.eligible, c.retained, c.retained / NULLIF(c.eligible, 0) * 100.0 AS retention_pct
FROM curve c JOIN sizes s USING (cohort_week)
