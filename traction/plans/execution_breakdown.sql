-- Runs since 2025-11-15 by mode, by channel and by UTC day, with failures.
WITH r AS (
    SELECT DISTINCT run_id, isDebug, status, createdAt, data.channel AS channel
    FROM workflow_runs
    WHERE createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
), pairs AS (
    SELECT 'mode' AS dimension,
           CASE WHEN isDebug THEN 'sandbox' WHEN NOT isDebug THEN 'production' ELSE 'unknown' END AS value,
           status FROM r
    UNION ALL
    SELECT 'channel', coalesce(channel, 'unknown'), status FROM r
    UNION ALL
    SELECT 'day', strftime(CAST(timezone('UTC', createdAt) AS DATE), '%Y-%m-%d'), status FROM r
)
SELECT dimension, value, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'FAILED') / count(*) * 100.0 AS failure_pct
FROM pairs
GROUP BY dimension, value
