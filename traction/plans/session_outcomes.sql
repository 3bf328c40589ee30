-- What was done within each closed app session.
WITH o AS (
    SELECT workflowId, companyId AS company_id FROM workflow_nodes WHERE companyId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workflowId ORDER BY createdAt, id) = 1
), a AS (
    SELECT o.company_id, b.createdAt AS at, 'edit' AS kind FROM (SELECT DISTINCT * FROM builder_activity) b JOIN o USING (workflowId)
    UNION ALL SELECT data.company.id, createdAt, 'sandbox'
    FROM (SELECT DISTINCT run_id, data, createdAt FROM workflow_runs WHERE type = 'SKILL' AND isDebug)
    UNION ALL SELECT company_id, created_at, 'template' FROM (SELECT DISTINCT event_id, company_id, created_at FROM template_events)
), s AS (
    SELECT DISTINCT session_id, company_id, started_at, ended_at FROM app_sessions WHERE company_id IS NOT NULL AND ended_at >= started_at
), c AS (
    SELECT s.session_id, s.company_id, s.started_at, epoch_us(s.ended_at) - epoch_us(s.started_at) AS us,
           count(*) FILTER (WHERE kind = 'edit')::BIGINT AS edits, count(*) FILTER (WHERE kind = 'sandbox')::BIGINT AS sandbox_runs,
           count(*) FILTER (WHERE kind = 'template')::BIGINT AS template_events
    FROM s LEFT JOIN a ON a.company_id = s.company_id AND a.at BETWEEN s.started_at AND s.ended_at
    GROUP BY 1, 2, 3, 4
)
SELECT session_id, company_id, started_at, us / 60000000.0 AS minutes, edits, sandbox_runs, template_events,
       CASE WHEN sandbox_runs > 0 THEN 'tested' WHEN edits > 0 THEN 'built' WHEN template_events > 0 THEN 'templates' ELSE 'idle' END AS outcome
FROM c
