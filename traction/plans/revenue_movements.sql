-- Revenue per currency and month by how accounts moved since the month before.
WITH p AS (
    SELECT company_id, lower(currency) AS currency, date_trunc('month', timezone('UTC', coalesce(paid_at, created_at)))::DATE AS month, sum(amount_paid) AS revenue
    FROM (SELECT DISTINCT id, company_id, currency, amount_paid, paid_at, created_at FROM invoices WHERE amount_paid > 0 AND company_id IS NOT NULL)
    GROUP BY 1, 2, 3
), bounds AS (SELECT currency, min(month) AS lo, max(month) AS hi FROM p GROUP BY 1),
grid AS (
    SELECT a.company_id, a.currency, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT company_id, currency FROM p) a JOIN bounds USING (currency)
), m AS (
    SELECT g.currency, g.month, coalesce(revenue, 0) AS revenue,
           coalesce(lag(revenue) OVER w, 0) AS last, coalesce(sum(revenue) OVER (PARTITION BY g.company_id, g.currency ORDER BY g.month
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM grid g LEFT JOIN p USING (company_id, currency, month) WINDOW w AS (PARTITION BY g.company_id, g.currency ORDER BY g.month)
)
SELECT currency, month,
       CASE WHEN revenue = 0 THEN 'lost' WHEN earlier = 0 THEN 'new' WHEN last = 0 THEN 'returned'
            WHEN revenue > last THEN 'grown' WHEN revenue < last THEN 'shrunk' ELSE 'unchanged' END AS movement,
       count(*)::BIGINT AS accounts, sum(revenue)::DECIMAL(28,4) AS revenue, sum(revenue - last)::DECIMAL(28,4) AS change
FROM m WHERE revenue > 0 OR last > 0
GROUP BY 1, 2, 3
