-- Ledger rows created since 2025-01-01, repeats kept.
SELECT * FROM wallet_transactions WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
