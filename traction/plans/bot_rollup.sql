-- Per-account bot summary over all bots.
SELECT company_id,
       count(*)::BIGINT AS total_bots,
       count(*) FILTER (WHERE in_production)::BIGINT AS production_bots,
       count(*) FILTER (WHERE connected)::BIGINT AS connected_bots,
       coalesce(list_sort(list_distinct(list(type) FILTER (WHERE type IS NOT NULL))), []) AS bot_types,
       coalesce(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))), []) AS bot_states,
       min(created_at) AS first_bot_created,
       max(created_at) AS last_bot_created
FROM bots
GROUP BY company_id
