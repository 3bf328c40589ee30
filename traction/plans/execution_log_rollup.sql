-- Per account: execution-log counters since a date, each log once.
SELECT company.id AS company_id,
       (min({'a': createdAt, 'b': skill.name, 'n': company.name})).n AS company_name,
       sum(total)::BIGINT AS total_executions,
       sum(status.completed)::BIGINT AS completed,
       sum(status.waiting)::BIGINT AS waiting,
       sum(status.crashed)::BIGINT AS crashed,
       count(DISTINCT skill.name)::BIGINT AS skill_count,
       min(createdAt) AS first_execution,
       max(createdAt) AS last_execution
FROM (SELECT DISTINCT * FROM execution_logs)
WHERE company.id IS NOT NULL AND createdAt >= TIMESTAMPTZ '2025-11-15 00:00:00+00'
GROUP BY 1
