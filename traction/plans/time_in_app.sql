-- Total time in the app and the accounts that spent any.
WITH dur AS (
    SELECT company_id,
           sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS total_time_minutes,
           count(*)::BIGINT AS session_count
    FROM (SELECT DISTINCT session_id, company_id, started_at, ended_at FROM app_sessions
          WHERE company_id IS NOT NULL)
    WHERE ended_at IS NOT NULL AND ended_at >= started_at
    GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(dur.total_time_minutes, 0.0) AS total_time_minutes,
           coalesce(dur.session_count, 0)::BIGINT AS session_count
    FROM companies c
    LEFT JOIN dur USING (company_id)
)
SELECT coalesce(sum(total_time_minutes), 0.0) AS total_minutes,
       coalesce(sum(total_time_minutes), 0.0) / 60.0 AS total_hours,
       count(*) FILTER (WHERE total_time_minutes > 0)::BIGINT AS accounts_with_time,
       coalesce(count(*) FILTER (WHERE total_time_minutes > 0) / NULLIF(count(*), 0) * 100.0, 0.0) AS share_with_time_pct,
       avg(total_time_minutes) FILTER (WHERE total_time_minutes > 0) AS mean_minutes_with_time
FROM features
