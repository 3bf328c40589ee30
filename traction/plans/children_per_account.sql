-- Rows and rows-per-account distribution of bots, subscription items and wallets.
WITH per AS (
    SELECT 'bots' AS child_table, company_id, count(*) AS n FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
    UNION ALL SELECT 'subscriptions' AS child_table, company_id, count(*) AS n FROM (SELECT DISTINCT ON (subscription_id, product_id) * FROM subscriptions) WHERE company_id IS NOT NULL GROUP BY company_id
    UNION ALL SELECT 'credit_wallets' AS child_table, company_id, count(*) AS n FROM credit_wallets WHERE company_id IS NOT NULL GROUP BY company_id
)
SELECT child_table, sum(n)::BIGINT AS child_rows, count(*)::BIGINT AS accounts, avg(n) AS mean_per_account,
       stddev_samp(n) AS stddev_per_account, min(n)::BIGINT AS min_per_account,
       quantile_cont(n, 0.25) AS p25_per_account, quantile_cont(n, 0.5) AS median_per_account,
       quantile_cont(n, 0.75) AS p75_per_account, max(n)::BIGINT AS max_per_account
FROM per GROUP BY child_table
