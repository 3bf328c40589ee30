-- Accounts whose name or slug contains 'salud', ignoring case.
SELECT company_id, company_name, slug FROM companies
WHERE coalesce(contains(lower(company_name), 'salud'), false) OR coalesce(contains(lower(slug), 'salud'), false)
