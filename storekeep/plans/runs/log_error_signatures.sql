WITH lines AS (
    SELECT exec_id, job_id, unnest(string_split_regex(log_text, '\r?\n')) AS line FROM {{final_logs}}
)
SELECT site_id, regexp_replace(replace(line[29:], job_id, '<job>'), '[0-9]+', '#', 'g') AS signature,
       count(*) AS error_lines, count(DISTINCT exec_id) AS runs, count(DISTINCT (project_name, flow_id)) AS flows,
       max(exec_id) AS last_exec_id
FROM lines JOIN execution_flows USING (exec_id)
WHERE line[20:28] = ' ERROR - '
GROUP BY ALL
