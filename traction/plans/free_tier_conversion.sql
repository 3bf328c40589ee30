-- Wallets with usage, over the allowance, and their ratio.
WITH k AS (
    SELECT count(*) FILTER (WHERE total_used > 0)::BIGINT AS wallets_with_usage,
           count(*) FILTER (WHERE total_used > free_conversations)::BIGINT AS wallets_over_allowance
    FROM credit_wallets
)
SELECT *, coalesce(wallets_over_allowance / NULLIF(wallets_with_usage, 0) * 100.0, 0.0) AS conversion_pct FROM k
