-- Bot, live production channel and bot count per account.
WITH bot AS (
    SELECT company_id, true AS has_bot,
           bool_or(coalesce(in_production AND state = 1, false)) AS has_prod_channel,
           count(*)::BIGINT AS bot_count
    FROM bots WHERE company_id IS NOT NULL GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(bot.has_bot, false) AS has_bot,
           coalesce(bot.has_prod_channel, false) AS has_prod_channel,
           coalesce(bot.bot_count, 0)::BIGINT AS bot_count
    FROM companies c
    LEFT JOIN bot USING (company_id)
)
SELECT company_id, has_bot, has_prod_channel, bot_count
FROM features
