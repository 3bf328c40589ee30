-- Per-account app session summary, one row per session id.
WITH s AS (
    SELECT DISTINCT session_id, company_id, user_id, started_at
    FROM app_sessions
    WHERE company_id IS NOT NULL
)
SELECT company_id,
       min(started_at) AS first_session,
       max(started_at) AS last_session,
       count(DISTINCT CAST(timezone('UTC', started_at) AS DATE))::BIGINT AS days_active,
       count(*)::BIGINT AS total_sessions,
       count(DISTINCT user_id)::BIGINT AS user_count
FROM s
GROUP BY company_id
