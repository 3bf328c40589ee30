-- Per-account wallet ledger summary, one row per transaction id.
WITH t AS (
    SELECT DISTINCT transaction_id, company_id, action, amount, status, created_at
    FROM wallet_transactions
    WHERE company_id IS NOT NULL
)
SELECT company_id,
       count(*)::BIGINT AS total_transactions,
       count(*) FILTER (WHERE action IN ('DEDUCT', 'CHARGE', 'DEBIT'))::BIGINT AS charge_count,
       coalesce(sum(amount) FILTER (WHERE action IN ('DEDUCT', 'CHARGE', 'DEBIT')), 0) AS total_charged,
       coalesce(sum(amount) FILTER (WHERE action IN ('ADD', 'CREDIT', 'TOPUP')), 0) AS total_credited,
       min(created_at) AS first_transaction,
       max(created_at) AS last_transaction,
       array_to_string(list_sort(list_distinct(list(action) FILTER (WHERE action IS NOT NULL))), ',') AS actions,
       array_to_string(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), ',') AS statuses
FROM t
GROUP BY company_id
