-- Usage flags and summed usage and allowance per account.
WITH wallet AS (
    SELECT company_id,
           bool_or(coalesce(total_used > 0, false)) AS used_conversations,
           bool_or(coalesce(total_used > free_conversations, false)) AS exceeded_free_tier,
           sum(total_used) AS total_used, sum(free_conversations)::BIGINT AS free_conversations
    FROM credit_wallets WHERE company_id IS NOT NULL GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(wallet.used_conversations, false) AS used_conversations,
           coalesce(wallet.exceeded_free_tier, false) AS exceeded_free_tier,
           coalesce(wallet.total_used, 0) AS total_used,
           coalesce(wallet.free_conversations, 0)::BIGINT AS free_conversations
    FROM companies c
    LEFT JOIN wallet USING (company_id)
)
SELECT company_id, used_conversations, exceeded_free_tier, total_used, free_conversations
FROM features
