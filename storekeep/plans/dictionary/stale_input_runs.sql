WITH loaders AS (FROM {{table_loaders}} WHERE project_name <> ''),
needs AS (
    SELECT DISTINCT l.site_id, fed.project_name, feeder.project_name AS upstream_project
    FROM {{table_lineage}} AS l
    JOIN loaders fed ON fed.site_id = l.site_id AND fed.table_name = l.table_name
    JOIN loaders feeder ON feeder.site_id = l.site_id AND feeder.table_name = l.upstream_table
    WHERE distance = 1 AND fed.project_name <> feeder.project_name
), successes AS (
    FROM execution_flows WHERE status = 50 AND start_time >= 0 AND end_time >= 0
)
SELECT run.exec_id, upstream_project, run.site_id, run.project_name, run.start_time,
       max(ready.end_time) FILTER (ready.end_time < run.start_time) AS last_ready,
       min(ready.end_time) FILTER (ready.end_time > run.start_time) AS next_ready
FROM successes run
JOIN needs USING (site_id, project_name)
LEFT JOIN successes ready ON ready.site_id = run.site_id AND ready.project_name = upstream_project
GROUP BY ALL
HAVING count(*) FILTER (ready.end_time BETWEEN run.start_time - run.start_time % 86400000 AND run.start_time) = 0
