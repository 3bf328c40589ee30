-- Every account's events across sources.
SELECT company_id, created_at AS event_time, 'signup' AS event_type, CAST(company_id AS VARCHAR) AS source_id
FROM companies WHERE created_at IS NOT NULL
UNION ALL SELECT company_id, min(created_at), 'subscription', subscription_id FROM subscriptions
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL GROUP BY company_id, subscription_id
UNION ALL SELECT company_id, created_at, 'bot', bot_id FROM bots WHERE company_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL SELECT company_id, min(paid_at), 'invoice_paid', id FROM invoices
    WHERE company_id IS NOT NULL AND paid_at IS NOT NULL GROUP BY company_id, id
UNION ALL SELECT company_id, min(started_at), 'session', CAST(session_id AS VARCHAR) FROM app_sessions
    WHERE company_id IS NOT NULL AND started_at IS NOT NULL GROUP BY company_id, session_id
UNION ALL SELECT company_id, min(created_at), 'template', CAST(event_id AS VARCHAR) FROM template_events
    WHERE company_id IS NOT NULL AND created_at IS NOT NULL GROUP BY company_id, event_id
UNION ALL SELECT data.company.id, min(createdAt), 'run', CAST(run_id AS VARCHAR) FROM workflow_runs
    WHERE data.company.id IS NOT NULL AND createdAt IS NOT NULL GROUP BY data.company.id, run_id
