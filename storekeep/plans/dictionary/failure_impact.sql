WITH loaders AS {{table_loaders}},
failed AS (
    SELECT site_id, project_name FROM execution_flows
    WHERE start_time >= epoch_ms(TIMESTAMP '2024-03-31')
    GROUP BY ALL HAVING last(coalesce(status, 0) ORDER BY start_time, exec_id) NOT IN (30, 50)
), broken AS (
    SELECT site_id, table_name, project_name, 0 AS distance FROM loaders JOIN failed USING (site_id, project_name)
), reached AS (
    FROM broken
    UNION ALL
    SELECT l.site_id, l.table_name, project_name, l.distance
    FROM {{table_lineage}} AS l JOIN broken b ON b.site_id = l.site_id AND b.table_name = l.upstream_table
)
SELECT site_id, table_name, min(distance) AS distance, count(DISTINCT reached.project_name) AS causes, principal
FROM reached JOIN loaders USING (site_id, table_name)
GROUP BY site_id, table_name, principal
