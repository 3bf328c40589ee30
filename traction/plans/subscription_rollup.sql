-- Per-account subscription item summary, one row per (subscription, product).
WITH items AS (
    SELECT DISTINCT ON (subscription_id, product_id)
           subscription_id, product_id, company_id, product_name, status, created_at
    FROM subscriptions
    WHERE company_id IS NOT NULL
)
SELECT company_id,
       count(*)::BIGINT AS subscription_count,
       count(DISTINCT subscription_id)::BIGINT AS distinct_subscriptions,
       list_sort(list_distinct(list(status))) AS statuses,
       list_sort(list_distinct(list(product_name))) AS products,
       min(created_at) AS first_subscription,
       coalesce(bool_or(status = 'ACTIVE'), false) AS has_active,
       coalesce(bool_or(status = 'TRIALING'), false) AS has_trialing,
       bool_or(coalesce(contains(lower(product_name), 'brain'), false)) AS has_builder,
       bool_or(coalesce(contains(lower(product_name), 'connect'), false)) AS has_addon,
       count(*) FILTER (WHERE contains(lower(product_name), 'connect') AND status = 'ACTIVE')::BIGINT AS addon_active_count,
       count(*) FILTER (WHERE contains(lower(product_name), 'connect') AND status = 'TRIALING')::BIGINT AS addon_trialing_count
FROM items
GROUP BY company_id
