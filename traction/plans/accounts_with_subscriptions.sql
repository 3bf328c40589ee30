-- Every account with its subscription items since 2025-01-01.
WITH items AS (
    SELECT DISTINCT ON (subscription_id, product_id) company_id, subscription_id, product_name, status,
           created_at AS subscription_created_at
    FROM subscriptions
    WHERE company_id IS NOT NULL AND created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT c.company_id, c.company_name, c.plan, i.subscription_id, i.product_name, i.status, i.subscription_created_at
FROM companies c LEFT JOIN items i USING (company_id)
