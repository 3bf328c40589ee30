-- Named accounts labelled 'name (slug)'.
SELECT company_id, company_name, slug,
       CASE WHEN slug IS NOT NULL THEN company_name || ' (' || slug || ')' ELSE company_name END AS label
FROM companies WHERE company_name IS NOT NULL
