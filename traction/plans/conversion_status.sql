-- Four conversion slices from stage totals.
WITH bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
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
           coalesce(paid.actually_paid, false) AS actually_paid,
           coalesce(paid.total_paid, 0) AS total_paid
    FROM companies c
    LEFT JOIN bot USING (company_id)
    LEFT JOIN paid USING (company_id)
),
t AS (
    SELECT count(*)::BIGINT AS t, count(*) FILTER (WHERE has_bot)::BIGINT AS b,
           count(*) FILTER (WHERE has_prod_channel)::BIGINT AS p, count(*) FILTER (WHERE actually_paid)::BIGINT AS y
    FROM features
)
SELECT 1 AS slice_order, 'no_bot' AS slice, t - b AS accounts FROM t
UNION ALL SELECT 2, 'bot_not_production', b - p FROM t
UNION ALL SELECT 3, 'production_not_paid', greatest(0, p - y) FROM t
UNION ALL SELECT 4, 'paid', y FROM t
