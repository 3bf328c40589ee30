-- Eight-stage builder funnel with signed drop and kept ratio.
WITH bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
),
exec AS (
    SELECT company_id,
           count(*) FILTER (WHERE isDebug)::BIGINT AS sandbox_executions,
           count(*) FILTER (WHERE NOT isDebug)::BIGINT AS prod_executions,
           min(createdAt) AS first_execution
    FROM (SELECT DISTINCT run_id, data.company.id AS company_id, isDebug, createdAt FROM workflow_runs
          WHERE type = 'SKILL' AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00' AND data.company.id IS NOT NULL)
    GROUP BY company_id
),
wallet AS (
    SELECT company_id,
           bool_or(coalesce(total_used > 0, false)) AS used_conversations,
           bool_or(coalesce(total_used > free_conversations, false)) AS exceeded_free_tier,
           sum(total_used) AS total_used, sum(free_conversations)::BIGINT AS free_conversations
    FROM credit_wallets WHERE company_id IS NOT NULL GROUP BY company_id
),
paid AS (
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
           coalesce(bot.has_bot, false) AS has_bot,
           coalesce(bot.has_prod_channel, false) AS has_prod_channel,
           coalesce(bot.bot_count, 0)::BIGINT AS bot_count,
           coalesce(exec.sandbox_executions, 0)::BIGINT AS sandbox_executions,
           coalesce(exec.prod_executions, 0)::BIGINT AS prod_executions,
           coalesce(exec.sandbox_executions, 0) + coalesce(exec.prod_executions, 0) > 0 AS has_workflow,
           coalesce(exec.sandbox_executions, 0) > 0 AS has_sandbox,
           coalesce(exec.prod_executions, 0) > 0 AS has_prod_exec,
           exec.first_execution,
           coalesce(wallet.used_conversations, false) AS used_conversations,
           coalesce(wallet.exceeded_free_tier, false) AS exceeded_free_tier,
           coalesce(wallet.total_used, 0) AS total_used,
           coalesce(wallet.free_conversations, 0)::BIGINT AS free_conversations,
           coalesce(paid.actually_paid, false) AS actually_paid,
           coalesce(paid.total_paid, 0) AS total_paid
    FROM companies c
    LEFT JOIN bot USING (company_id)
    LEFT JOIN exec USING (company_id)
    LEFT JOIN wallet USING (company_id)
    LEFT JOIN paid USING (company_id)
),
counts AS (
    SELECT count(*) FILTER (WHERE true)::BIGINT AS s1,
           count(*) FILTER (WHERE has_bot)::BIGINT AS s2,
           count(*) FILTER (WHERE has_workflow)::BIGINT AS s3,
           count(*) FILTER (WHERE has_sandbox)::BIGINT AS s4,
           count(*) FILTER (WHERE has_prod_exec)::BIGINT AS s5,
           count(*) FILTER (WHERE used_conversations)::BIGINT AS s6,
           count(*) FILTER (WHERE exceeded_free_tier)::BIGINT AS s7,
           count(*) FILTER (WHERE actually_paid)::BIGINT AS s8
    FROM features
),
stages AS (
    SELECT 1 AS stage_order, 'signup' AS stage, s1 AS accounts, NULL::BIGINT AS prev, s1 AS first FROM counts
    UNION ALL SELECT 2 AS stage_order, 'created_bot' AS stage, s2 AS accounts, s1 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 3 AS stage_order, 'executed' AS stage, s3 AS accounts, s2 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 4 AS stage_order, 'sandbox' AS stage, s4 AS accounts, s3 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 5 AS stage_order, 'production_run' AS stage, s5 AS accounts, s4 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 6 AS stage_order, 'used_conversations' AS stage, s6 AS accounts, s5 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 7 AS stage_order, 'exceeded_free_tier' AS stage, s7 AS accounts, s6 AS prev, s1 AS first FROM counts
    UNION ALL SELECT 8 AS stage_order, 'paid' AS stage, s8 AS accounts, s7 AS prev, s1 AS first FROM counts
)
SELECT stage_order::INTEGER AS stage_order, stage, accounts, coalesce(accounts / NULLIF(first, 0) * 100.0, 0.0) AS pct_of_signups,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE (prev - accounts) / prev * 100.0 END AS drop_pct,
       CASE WHEN prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0 ELSE accounts / prev END AS kept_ratio
FROM stages
