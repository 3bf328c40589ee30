-- Subscription items with a price created in the default period.
SELECT DISTINCT subscription_id, product_id, product_name, price_id, status, current_period_start AS subscription_start,
       current_period_end AS subscription_end, created_at, trial_start, trial_end, canceled_at, quantity
FROM subscriptions
WHERE price_id IS NOT NULL
  AND created_at BETWEEN TIMESTAMPTZ '2025-12-18 05:00:00+00' AND TIMESTAMPTZ '2026-12-30 04:59:59+00'
