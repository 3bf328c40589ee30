-- Signups per UTC day over the days that have any.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS signup_date, count(*)::BIGINT AS signups FROM companies GROUP BY 1
