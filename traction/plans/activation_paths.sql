-- Paths that accounts took after signup, internal accounts left out.
WITH a AS (
    SELECT company_id FROM companies
    WHERE NOT coalesce(contains(lower(email), '@corp.example') OR contains(lower(email), 'impersonate'), false)
      AND NOT coalesce(contains(lower(slug), 'vendorlab'), false)
      AND NOT coalesce(lower(regexp_replace(company_name,
            '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')) IN ('test', 'qa'), false)
), s AS (
    SELECT company_id, 1 AS o, 'login' AS step, started_at AS seen FROM app_sessions
    UNION ALL SELECT company_id, 2, 'bot', created_at FROM bots
    UNION ALL SELECT companyId, 3, 'build', createdAt FROM workflow_nodes
    UNION ALL SELECT data.company.id, 4, 'sandbox', createdAt FROM workflow_runs WHERE type = 'SKILL' AND isDebug
    UNION ALL SELECT data.company.id, 5, 'production', createdAt FROM workflow_runs WHERE type = 'SKILL' AND NOT isDebug
    UNION ALL SELECT company_id, 6, 'template', created_at FROM template_events WHERE action = 'CREATE'
    UNION ALL SELECT company_id, 7, 'payment', paid_at FROM invoices WHERE amount_paid > 0
), f AS (
    SELECT company_id, o, step, min(seen) AS seen FROM s WHERE seen IS NOT NULL GROUP BY 1, 2, 3
), p AS (
    SELECT a.company_id, concat_ws(' > ', 'signup', string_agg(step, ' > ' ORDER BY seen, o)) AS path, count(step) AS steps
    FROM a LEFT JOIN f USING (company_id) GROUP BY 1
)
SELECT path, steps::INTEGER AS steps, count(*)::BIGINT AS accounts, count(*) / (SELECT count(*) FROM a) * 100.0 AS pct
FROM p GROUP BY 1, 2
