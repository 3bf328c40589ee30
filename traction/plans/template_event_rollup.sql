-- Per-account template event summary, one row per event id.
WITH e AS (
    SELECT DISTINCT event_id, company_id, company_name, user_id, action, created_at
    FROM template_events
    WHERE company_id IS NOT NULL
)
SELECT company_id,
       first(company_name ORDER BY created_at, event_id) AS company_name,
       count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE action = 'CREATE')::BIGINT AS created_templates,
       count(*) FILTER (WHERE action = 'UPDATE')::BIGINT AS updated_templates,
       count(*) FILTER (WHERE action = 'DELETE')::BIGINT AS deleted_templates,
       min(created_at) AS first_event,
       max(created_at) AS last_event,
       count(DISTINCT user_id)::BIGINT AS user_count
FROM e
GROUP BY company_id
