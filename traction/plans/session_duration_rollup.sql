-- Per-account minutes over closed, non-negative sessions, one row per session id.
WITH s AS (
    SELECT DISTINCT session_id, company_id, started_at, ended_at
    FROM app_sessions
    WHERE company_id IS NOT NULL
)
SELECT company_id,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS total_time_minutes,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) / count(*) AS avg_session_minutes,
       count(*)::BIGINT AS session_count
FROM s
WHERE ended_at IS NOT NULL AND ended_at >= started_at
GROUP BY company_id
