-- Per wallet: over the free allowance, paid excess and share of the allowance used.
SELECT id, company_id, total_used, free_conversations,
       CASE WHEN total_used IS NULL OR free_conversations IS NULL THEN NULL
            ELSE total_used > free_conversations END AS exceeded_free_tier,
       CAST(CASE WHEN total_used IS NULL OR free_conversations IS NULL THEN NULL
                 WHEN total_used > free_conversations THEN total_used - free_conversations
                 ELSE 0 END AS DECIMAL(18, 4)) AS paid_conversations,
       CAST(CASE WHEN total_used IS NULL OR free_conversations IS NULL THEN NULL
                 WHEN free_conversations = 0 THEN 0
                 ELSE round(CAST(total_used * 100 AS DECIMAL(38, 10))
                            / CAST(free_conversations AS DECIMAL(38, 10)), 2) END AS DECIMAL(18, 2))
           AS free_tier_usage_pct
FROM credit_wallets
