-- Subscription items matching each product family.
WITH k AS (
    SELECT 'builder' AS family, count(*) FILTER (WHERE contains(lower(product_name), 'brain'))::BIGINT AS items FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions)
    UNION ALL SELECT 'addon', count(*) FILTER (WHERE contains(lower(product_name), 'connect')) FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions)
)
SELECT family, items FROM k WHERE items > 0
