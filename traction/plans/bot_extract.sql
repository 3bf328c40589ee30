-- Bots created since 2025-01-01 with all their columns.
SELECT * FROM bots WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
