-- Subscriptions, bots, ledger rows, invoices and sessions per account.
SELECT c.company_id,
       coalesce((SELECT count(DISTINCT subscription_id) FROM subscriptions s WHERE s.company_id = c.company_id), 0)::BIGINT AS subscriptions,
       coalesce((SELECT count(*) FROM bots b WHERE b.company_id = c.company_id), 0)::BIGINT AS bots,
       coalesce((SELECT count(DISTINCT transaction_id) FROM wallet_transactions t WHERE t.company_id = c.company_id), 0)::BIGINT AS transactions,
       coalesce((SELECT count(DISTINCT id) FROM invoices i WHERE i.company_id = c.company_id), 0)::BIGINT AS invoices,
       coalesce((SELECT count(DISTINCT session_id) FROM app_sessions a WHERE a.company_id = c.company_id), 0)::BIGINT AS sessions
FROM companies c
