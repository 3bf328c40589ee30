-- Accounts linked by owner, organization or email, also through others.
WITH RECURSIVE a AS (
    SELECT company_id, created_at, owner_id, organization_id, nullif(lower(regexp_replace(email,
           '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')), '') AS mail
    FROM companies
    WHERE NOT coalesce(contains(lower(email), '@corp.example') OR contains(lower(email), 'impersonate'), false)
      AND NOT coalesce(contains(lower(slug), 'vendorlab'), false)
      AND NOT coalesce(lower(regexp_replace(company_name,
            '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g')) IN ('test', 'qa'), false)
), k AS (
    SELECT company_id, 'o' || owner_id AS key FROM a WHERE owner_id IS NOT NULL
    UNION SELECT company_id, 'g' || organization_id FROM a WHERE organization_id IS NOT NULL
    UNION SELECT company_id, 'e' || mail FROM a WHERE mail IS NOT NULL
), l AS (SELECT DISTINCT x.company_id AS a, y.company_id AS b FROM k x JOIN k y USING (key)),
r AS (SELECT company_id, company_id AS other FROM a UNION SELECT r.company_id, l.b FROM r JOIN l ON l.a = r.other),
g AS (SELECT company_id, min(other) AS group_id FROM r GROUP BY 1)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY created_at, company_id) = 1 AS first_signup
FROM g JOIN a USING (company_id)
