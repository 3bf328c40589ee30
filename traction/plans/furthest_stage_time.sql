-- Accounts and mean minutes in the app per furthest stage.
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
dur AS (
    SELECT company_id,
           sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS total_time_minutes,
           count(*)::BIGINT AS session_count
    FROM (SELECT DISTINCT session_id, company_id, started_at, ended_at FROM app_sessions
          WHERE company_id IS NOT NULL)
    WHERE ended_at IS NOT NULL AND ended_at >= started_at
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
           coalesce(paid.total_paid, 0) AS total_paid,
           coalesce(dur.total_time_minutes, 0.0) AS total_time_minutes,
           coalesce(dur.session_count, 0)::BIGINT AS session_count
    FROM companies c
    LEFT JOIN bot USING (company_id)
    LEFT JOIN paid USING (company_id)
    LEFT JOIN dur USING (company_id)
)
SELECT CASE WHEN actually_paid THEN 'paid' WHEN has_prod_channel THEN 'production_channel'
            WHEN has_bot THEN 'bot' WHEN total_time_minutes > 0 THEN 'engaged' ELSE 'signup_only' END AS stage,
       count(*)::BIGINT AS accounts, avg(total_time_minutes) AS avg_minutes
FROM features
GROUP BY 1
