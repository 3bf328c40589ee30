-- Count and percent of each value of categorical fields.
SELECT 'companies.plan' AS field, CAST(plan AS VARCHAR) AS value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM companies) * 100.0 AS pct FROM companies WHERE plan IS NOT NULL GROUP BY plan
UNION ALL SELECT 'companies.environment' AS field, CAST(environment AS VARCHAR) AS value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM companies) * 100.0 AS pct FROM companies WHERE environment IS NOT NULL GROUP BY environment
UNION ALL SELECT 'subscriptions.status' AS field, CAST(status AS VARCHAR) AS value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions)) * 100.0 AS pct FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions) WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'subscriptions.product_name' AS field, CAST(product_name AS VARCHAR) AS value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions)) * 100.0 AS pct FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions) WHERE product_name IS NOT NULL GROUP BY product_name
UNION ALL SELECT 'bots.type' AS field, CAST(type AS VARCHAR) AS value, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM bots) * 100.0 AS pct FROM bots WHERE type IS NOT NULL GROUP BY type
