-- Signups per observed week with the previous week's count and change.
WITH w AS (SELECT CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS signup_week, count(*)::BIGINT AS signups FROM companies GROUP BY 1),
l AS (SELECT signup_week, signups, lag(signups) OVER (ORDER BY signup_week) AS previous_signups FROM w)
SELECT signup_week, CAST(signup_week + 6 AS DATE) AS week_end, strftime(signup_week, '%b %d') || ' - ' || strftime(signup_week + 6, '%b %d') AS week_label,
       signups, previous_signups, (signups - previous_signups) / previous_signups * 100.0 AS pct_change
FROM l
