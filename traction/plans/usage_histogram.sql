-- Wallets by share of the free allowance used, right-closed bins.
WITH v AS (SELECT CASE WHEN free_conversations = 0 THEN 0 ELSE round(CAST(total_used * 100 AS DECIMAL(38, 10)) / CAST(free_conversations AS DECIMAL(38, 10)), 2) END AS p FROM credit_wallets WHERE total_used IS NOT NULL AND free_conversations IS NOT NULL)
SELECT 1 AS bin_order, '0-25' AS bin, count(*) FILTER (WHERE p > 0 AND p <= 25)::BIGINT AS wallets FROM v
UNION ALL SELECT 2 AS bin_order, '25-50' AS bin, count(*) FILTER (WHERE p > 25 AND p <= 50)::BIGINT AS wallets FROM v
UNION ALL SELECT 3 AS bin_order, '50-75' AS bin, count(*) FILTER (WHERE p > 50 AND p <= 75)::BIGINT AS wallets FROM v
UNION ALL SELECT 4 AS bin_order, '75-100' AS bin, count(*) FILTER (WHERE p > 75 AND p <= 100)::BIGINT AS wallets FROM v
UNION ALL SELECT 5 AS bin_order, '100-150' AS bin, count(*) FILTER (WHERE p > 100 AND p <= 150)::BIGINT AS wallets FROM v
UNION ALL SELECT 6 AS bin_order, '150-200' AS bin, count(*) FILTER (WHERE p > 150 AND p <= 200)::BIGINT AS wallets FROM v
UNION ALL SELECT 7 AS bin_order, '200+' AS bin, count(*) FILTER (WHERE p > 200)::BIGINT AS wallets FROM v
