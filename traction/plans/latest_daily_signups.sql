-- The ten most recent days with signups.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS signup_date, count(*)::BIGINT AS signups FROM companies
GROUP BY 1 ORDER BY 1 DESC LIMIT 10
