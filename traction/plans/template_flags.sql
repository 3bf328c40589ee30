-- Template event counters per account.
WITH tmpl AS (
    SELECT company_id, count(*)::BIGINT AS total_events,
           count(*) FILTER (WHERE action = 'CREATE')::BIGINT AS created_templates,
           count(*) FILTER (WHERE action = 'UPDATE')::BIGINT AS updated_templates,
           count(*) FILTER (WHERE action = 'DELETE')::BIGINT AS deleted_templates
    FROM (SELECT DISTINCT event_id, company_id, action FROM template_events WHERE company_id IS NOT NULL)
    GROUP BY company_id
),
features AS (
    SELECT c.company_id,
           c.created_at,
           c.plan,
           c.in_production,
           c.environment,
           coalesce(tmpl.total_events, 0)::BIGINT AS total_events,
           coalesce(tmpl.created_templates, 0)::BIGINT AS created_templates,
           coalesce(tmpl.updated_templates, 0)::BIGINT AS updated_templates,
           coalesce(tmpl.deleted_templates, 0)::BIGINT AS deleted_templates,
           coalesce(tmpl.created_templates, 0) > 0 AS has_template_usage
    FROM companies c
    LEFT JOIN tmpl USING (company_id)
)
SELECT company_id, total_events, created_templates, updated_templates, deleted_templates, has_template_usage
FROM features
