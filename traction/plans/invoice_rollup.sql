-- Per-account invoice summary for invoices of the window starting 2025-11-01.
WITH i AS (
    SELECT DISTINCT id, company_id, status, billing_reason, total, amount_paid, paid_at
    FROM invoices
    WHERE company_id IS NOT NULL
      AND (period_start >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
           OR created_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00')
)
SELECT company_id,
       count(*)::BIGINT AS invoice_count,
       coalesce(sum(amount_paid), 0) AS total_paid,
       coalesce(sum(total), 0) AS total_invoiced,
       count(*) FILTER (WHERE amount_paid > 0)::BIGINT AS paid_invoices,
       count(*) FILTER (WHERE lower(status) = 'paid')::BIGINT AS paid_status_count,
       min(paid_at) AS first_payment,
       max(paid_at) AS last_payment,
       coalesce(list_sort(list_distinct(list(lower(status)) FILTER (WHERE status IS NOT NULL))), []) AS invoice_statuses,
       coalesce(list_sort(list_distinct(list(billing_reason) FILTER (WHERE billing_reason IS NOT NULL))), []) AS billing_reasons
FROM i
GROUP BY company_id
