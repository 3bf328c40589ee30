-- Every payment method on file with the account of its billing customer.
SELECT DISTINCT m.id AS payment_method_id, m.customer_id, c.company_id, m.type, m.created_at
FROM payment_methods m LEFT JOIN billing_customers c ON m.customer_id = c.id
