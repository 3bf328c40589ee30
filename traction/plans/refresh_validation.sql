-- Rows of each table by whether an account can be found for them.
WITH r AS (
    SELECT 'subscriptions' AS table_name, concat_ws('/', subscription_id, product_id)::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM subscriptions
    UNION ALL SELECT 'bots' AS table_name, bot_id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM bots
    UNION ALL SELECT 'credit_wallets' AS table_name, id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM credit_wallets
    UNION ALL SELECT 'wallet_transactions' AS table_name, transaction_id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM wallet_transactions
    UNION ALL SELECT 'invoices' AS table_name, id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM invoices
    UNION ALL SELECT 'workflow_runs' AS table_name, run_id::VARCHAR AS key, data.company.id AS company_id, createdAt AS seen FROM workflow_runs
    UNION ALL SELECT 'workflow_nodes' AS table_name, id::VARCHAR AS key, companyId AS company_id, createdAt AS seen FROM workflow_nodes
    UNION ALL SELECT 'app_sessions' AS table_name, session_id::VARCHAR AS key, company_id AS company_id, started_at AS seen FROM app_sessions
    UNION ALL SELECT 'template_events' AS table_name, event_id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM template_events
    UNION ALL SELECT 'execution_logs' AS table_name, log_id::VARCHAR AS key, company.id AS company_id, createdAt + INTERVAL 24 HOUR AS seen FROM execution_logs
    UNION ALL SELECT 'billing_customers' AS table_name, id::VARCHAR AS key, company_id AS company_id, created_at AS seen FROM billing_customers
), k AS (
    SELECT r.table_name, r.key, count(*) AS copies, min(r.company_id) AS company_id, min(r.seen) AS seen FROM r GROUP BY 1, 2
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE k.company_id IS NULL)::BIGINT AS no_account,
       count(*) FILTER (WHERE k.company_id IS NOT NULL AND c.company_id IS NULL)::BIGINT AS unknown_account,
       count(*) FILTER (WHERE c.created_at > k.seen)::BIGINT AS before_signup,
       count(*) FILTER (WHERE c.created_at <= k.seen)::BIGINT AS valid_rows
FROM k LEFT JOIN companies c ON c.company_id = k.company_id
GROUP BY 1
