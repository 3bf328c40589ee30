-- What each account did during its add-on trial, and how the trial ended.
WITH t AS (
    SELECT DISTINCT subscription_id, product_id, company_id, customer_id, trial_start,
           coalesce(trial_end, trial_start + INTERVAL 14 DAY) AS trial_end, status
    FROM subscriptions WHERE contains(lower(product_name), 'connect') AND trial_start IS NOT NULL
), e AS (
    SELECT t.subscription_id, t.product_id, count(*) AS n, count(*) FILTER (WHERE e.action = 'CREATE') AS created,
           count(DISTINCT e.user_id) AS users
    FROM t JOIN (SELECT DISTINCT event_id, company_id, user_id, action, created_at FROM template_events) e
      ON e.company_id = t.company_id AND e.created_at >= t.trial_start AND e.created_at < t.trial_end
    GROUP BY 1, 2
), s AS (
    SELECT t.subscription_id, t.product_id, count(DISTINCT CAST(timezone('UTC', s.started_at) AS DATE)) AS days
    FROM t JOIN app_sessions s
      ON s.company_id = t.company_id AND s.started_at >= t.trial_start AND s.started_at < t.trial_end
    GROUP BY 1, 2
)
SELECT t.subscription_id, t.product_id, t.company_id, t.trial_start, t.trial_end,
       coalesce(e.n, 0)::BIGINT AS template_events, coalesce(e.created, 0)::BIGINT AS created_templates,
       coalesce(e.users, 0)::BIGINT AS template_users, coalesce(s.days, 0)::BIGINT AS active_days,
       EXISTS (SELECT 1 FROM payment_methods m WHERE m.customer_id = t.customer_id AND m.created_at < t.trial_end) AS has_payment_method,
       CASE t.status WHEN 'ACTIVE' THEN 'paid' WHEN 'TRIALING' THEN 'trialing' ELSE 'not_converted' END AS outcome
FROM t LEFT JOIN e USING (subscription_id, product_id) LEFT JOIN s USING (subscription_id, product_id)
