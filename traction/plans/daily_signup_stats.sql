-- Mean, min and max daily signups over observed and calendar days.
WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS signup_date, count(*)::BIGINT AS signups FROM companies GROUP BY 1)
SELECT count(*)::BIGINT AS observed_days, avg(signups) AS mean_per_observed_day,
       min(signups)::BIGINT AS min_per_day, max(signups)::BIGINT AS max_per_day,
       coalesce(max(signup_date) - min(signup_date) + 1, 0)::BIGINT AS calendar_days,
       sum(signups) / (max(signup_date) - min(signup_date) + 1) AS mean_per_calendar_day
FROM d
