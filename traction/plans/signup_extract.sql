-- Accounts created since 2025-01-01 with all signup columns.
SELECT * FROM companies WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
