WITH daily AS {{latest_count_per_day}}
SELECT site_id, table_name, statistics_date, table_cnt, project_name,
       CASE WHEN project_name IS NULL THEN 'no_project' WHEN count(exec_id) = 0 THEN 'not_run'
            WHEN bool_or(status = 50) THEN 'succeeded' ELSE 'not_succeeded' END AS load_state
FROM daily
SEMI JOIN (SELECT * REPLACE (statistics_date + 1 AS statistics_date) FROM daily) AS shifted
    USING (site_id, table_name, statistics_date, table_cnt)
LEFT JOIN (FROM {{table_loaders}} WHERE project_name <> '') AS loaders USING (site_id, table_name)
LEFT JOIN (SELECT *, run_day AS statistics_date FROM {{started_runs}}) AS runs
    USING (site_id, project_name, statistics_date)
GROUP BY site_id, table_name, statistics_date, table_cnt, project_name
