-- Retention curves for all accounts, builder and add-on subscribers.
WITH life AS (
    SELECT company_id, min(started_at) AS first_activity, max(started_at) AS last_activity,
           count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active, count(*)::BIGINT AS total_sessions
    FROM (SELECT DISTINCT session_id, company_id, started_at FROM app_sessions WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
subs AS (
    SELECT company_id, true AS has_subscription,
           bool_or(status = 'ACTIVE') AS has_active_subscription,
           bool_or(status = 'TRIALING') AS has_trialing,
           bool_or(contains(lower(product_name), 'brain')) AS has_builder,
           bool_or(contains(lower(product_name), 'brain') AND status = 'ACTIVE') AS builder_active,
           bool_or(contains(lower(product_name), 'connect')) AS has_addon,
           bool_or(contains(lower(product_name), 'connect') AND status = 'ACTIVE') AS addon_active,
           bool_or(contains(lower(product_name), 'connect') AND status = 'TRIALING') AS addon_trialing
    FROM subscriptions WHERE company_id IS NOT NULL GROUP BY company_id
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
           coalesce(life.total_sessions, 0)::BIGINT AS total_sessions,
           coalesce(subs.has_subscription, false) AS has_subscription,
           coalesce(subs.has_active_subscription, false) AS has_active_subscription,
           coalesce(subs.has_trialing, false) AS has_trialing,
           coalesce(subs.has_builder, false) AS has_builder,
           coalesce(subs.builder_active, false) AS builder_active,
           coalesce(subs.has_addon, false) AS has_addon,
           coalesce(subs.addon_active, false) AS addon_active,
           coalesce(subs.addon_trialing, false) AS addon_trialing
    FROM companies c
    LEFT JOIN life USING (company_id)
    LEFT JOIN subs USING (company_id)
),
seg AS (
    SELECT 'all' AS segment, days_since_signup AS age, days_to_last_activity AS last FROM features
    UNION ALL SELECT 'builder', days_since_signup, days_to_last_activity FROM features WHERE has_builder
    UNION ALL SELECT 'addon', days_since_signup, days_to_last_activity FROM features WHERE has_addon
), acc AS (SELECT * FROM seg),
curve AS (
    SELECT segment, 0 AS period_order, 'day0' AS period, count(*)::BIGINT AS eligible, count(*)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 1 AS period_order, 'day1' AS period, count(*) FILTER (WHERE age >= 7)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 7 AND last >= 1)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 2 AS period_order, 'week1' AS period, count(*) FILTER (WHERE age >= 14)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 14 AND last >= 7)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 3 AS period_order, 'week2' AS period, count(*) FILTER (WHERE age >= 21)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 21 AND last >= 14)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 4 AS period_order, 'week3' AS period, count(*) FILTER (WHERE age >= 28)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 28 AND last >= 21)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 5 AS period_order, 'week4' AS period, count(*) FILTER (WHERE age >= 35)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 35 AND last >= 28)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 6 AS period_order, 'week5' AS period, count(*) FILTER (WHERE age >= 42)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 42 AND last >= 35)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 7 AS period_order, 'week6' AS period, count(*) FILTER (WHERE age >= 49)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 49 AND last >= 42)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 8 AS period_order, 'week7' AS period, count(*) FILTER (WHERE age >= 56)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 56 AND last >= 49)::BIGINT AS retained FROM acc GROUP BY segment
    UNION ALL SELECT segment, 9 AS period_order, 'week8' AS period, count(*) FILTER (WHERE age >= 63)::BIGINT AS eligible, count(*) FILTER (WHERE age >= 63 AND last >= 56)::BIGINT AS retained FROM acc GROUP BY segment
)
SELECT segment, period_order::INTEGER AS period_order, period, eligible, retained,
       retained / eligible * 100.0 AS retention_pct
FROM curve WHERE eligible > 0
