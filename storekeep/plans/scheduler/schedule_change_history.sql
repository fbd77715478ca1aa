WITH seen AS (
    SELECT site_id, project_name, captured_at, reply_id,
           coalesce(doc ->> '$.schedule.cronExpression', '') AS cron_expression
    FROM {{json_replies}} WHERE kind = 'schedule' AND project_name IS NOT NULL
), marked AS (
    SELECT *, cron_expression IS DISTINCT FROM
              lag(cron_expression) OVER (PARTITION BY site_id, project_name ORDER BY captured_at, reply_id) AS opens
    FROM seen
), versions AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, project_name ORDER BY captured_at, reply_id)::INT
              AS version_no
    FROM marked
)
SELECT site_id, project_name, version_no, cron_expression, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY site_id, project_name ORDER BY version_no) AS valid_to,
       count(*) AS replies
FROM versions GROUP BY site_id, project_name, version_no, cron_expression
