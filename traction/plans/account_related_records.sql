-- Records of all known accounts in five sources, repeated rows counted once.
WITH r AS (
    SELECT company_id, 'subscription' AS record_type, subscription_id AS record_id, product_name AS name, NULL AS detail,
           status, NULL::DECIMAL(18,4) AS amount, created_at, trial_end AS ended_at, product_id AS extra FROM subscriptions
    UNION SELECT company_id, 'bot', bot_id, bot_name, type, state::VARCHAR, NULL, created_at, NULL, NULL FROM bots
    UNION SELECT company_id, 'transaction', transaction_id, action, reason, status, amount, created_at, NULL, NULL FROM wallet_transactions
    UNION SELECT company_id, 'invoice', id, billing_reason, NULL, status, amount_paid, created_at, paid_at, NULL FROM invoices
    UNION SELECT company_id, 'session', session_id::VARCHAR, NULL, NULL, NULL, NULL, started_at, ended_at, NULL FROM app_sessions
)
SELECT company_id, record_type, record_id, name, detail, status, amount, created_at, ended_at
FROM r WHERE company_id IN (SELECT company_id FROM companies)
