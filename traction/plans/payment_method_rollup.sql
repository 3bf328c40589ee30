-- Per account: payment methods on file and the first one added.
SELECT c.company_id, count(DISTINCT m.id)::BIGINT AS payment_methods, min(m.created_at) AS first_method_added
FROM payment_methods m JOIN billing_customers c ON m.customer_id = c.id
WHERE c.company_id IS NOT NULL
GROUP BY 1
