-- Positive payments per account.
WITH paid AS (
    SELECT company_id, true AS actually_paid, sum(amount_paid) AS total_paid
    FROM (SELECT DISTINCT id, company_id, amount_paid FROM invoices
          WHERE company_id IS NOT NULL AND amount_paid > 0)
    GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(paid.actually_paid, false) AS actually_paid,
           coalesce(paid.total_paid, 0) AS total_paid
    FROM companies c
    LEFT JOIN paid USING (company_id)
)
SELECT company_id, actually_paid, total_paid
FROM features
