-- Rows, distinct keys and time span of every raw table.
SELECT 'companies' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT company_id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM companies
UNION ALL SELECT 'subscriptions' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT subscription_id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM subscriptions
UNION ALL SELECT 'bots' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT bot_id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM bots
UNION ALL SELECT 'credit_wallets' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM credit_wallets
UNION ALL SELECT 'wallet_transactions' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT transaction_id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM wallet_transactions
UNION ALL SELECT 'invoices' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM invoices
UNION ALL SELECT 'workflow_runs' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT run_id)::BIGINT AS distinct_keys, min(createdAt) AS min_time, max(createdAt) AS max_time FROM workflow_runs
UNION ALL SELECT 'node_runs' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT node_run_id)::BIGINT AS distinct_keys, min(createdAt) AS min_time, max(createdAt) AS max_time FROM node_runs
UNION ALL SELECT 'workflow_nodes' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT id)::BIGINT AS distinct_keys, min(createdAt) AS min_time, max(createdAt) AS max_time FROM workflow_nodes
UNION ALL SELECT 'builder_activity' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT activity_id)::BIGINT AS distinct_keys, min(createdAt) AS min_time, max(createdAt) AS max_time FROM builder_activity
UNION ALL SELECT 'app_sessions' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT session_id)::BIGINT AS distinct_keys, min(started_at) AS min_time, max(started_at) AS max_time FROM app_sessions
UNION ALL SELECT 'template_events' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT event_id)::BIGINT AS distinct_keys, min(created_at) AS min_time, max(created_at) AS max_time FROM template_events
