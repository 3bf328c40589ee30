-- The three target rates per signup week of self-service accounts.
WITH a AS (
    SELECT company_id, date_trunc('week', timezone('UTC', created_at))::DATE AS signup_week FROM companies
    WHERE plan = 'SELF_SERVICE' AND NOT coalesce(contains(lower(email), '@corp.example') OR contains(lower(email), 'impersonate'), false)
      AND NOT coalesce(contains(lower(slug), 'vendorlab'), false)
      AND NOT coalesce(lower(regexp_replace(company_name,
            '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')) IN ('test', 'qa'), false)
), e AS (
    SELECT data.company.id AS company_id, bool_or(isDebug IS NOT NULL) AS ran, bool_or(isDebug IS NOT NULL AND NOT isDebug) AS prod FROM workflow_runs
    WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' GROUP BY 1
), s AS (
    SELECT company_id, bool_or(contains(lower(product_name), 'connect')) AS addon,
           bool_or(contains(lower(product_name), 'connect') AND status = 'ACTIVE') AS paid FROM subscriptions GROUP BY 1
), w AS (
    SELECT signup_week, count(*)::BIGINT AS signups, count(*) FILTER (WHERE ran)::BIGINT AS executed, count(*) FILTER (WHERE prod)::BIGINT AS in_production,
           count(*) FILTER (WHERE addon)::BIGINT AS trials, count(*) FILTER (WHERE paid)::BIGINT AS paid_trials
    FROM a LEFT JOIN e USING (company_id) LEFT JOIN s USING (company_id) GROUP BY 1
), r AS (
    SELECT *, executed / signups * 100.0 AS execute_pct, CASE WHEN executed > 0 THEN in_production / executed * 100.0 END AS production_pct,
           CASE WHEN trials > 0 THEN paid_trials / trials * 100.0 END AS trial_paid_pct FROM w
)
SELECT *, (coalesce(execute_pct >= 25, false)::INTEGER + coalesce(production_pct >= 70, false)::INTEGER
           + coalesce(trial_paid_pct >= 10, false)::INTEGER)::INTEGER AS targets_met FROM r
