-- Invoices of the window starting 2025-11-01, rows as stored.
SELECT id, company_id, status, billing_reason, total, amount_paid, currency, paid_at, period_start, created_at
FROM invoices
WHERE period_start >= TIMESTAMPTZ '2025-11-01 00:00:00+00' OR created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
