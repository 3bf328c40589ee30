-- Monday-based signup weeks with labels and sizes.
SELECT CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS week_start, strftime(CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE), '%b %d') || ' - ' || strftime(CAST(date_trunc('week', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) + 6, '%b %d') AS week_label, count(*)::BIGINT AS signups
FROM companies GROUP BY 1, 2
