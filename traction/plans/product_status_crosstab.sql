-- Subscription items by product and status with totals.
WITH i AS (SELECT product_name, status FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions) WHERE product_name IS NOT NULL AND status IS NOT NULL)
SELECT product_name, status, count(*)::BIGINT AS items FROM i GROUP BY product_name, status
UNION ALL SELECT product_name, 'All', count(*) FROM i GROUP BY product_name
UNION ALL SELECT 'All', status, count(*) FROM i GROUP BY status
UNION ALL SELECT 'All', 'All', count(*) FROM i
