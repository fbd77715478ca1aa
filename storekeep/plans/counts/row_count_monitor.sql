WITH all_rows AS (
    SELECT site_id, 'execution_flows' AS table_name FROM execution_flows
    UNION ALL SELECT site_id, 'scheduler_replies' FROM scheduler_replies
    UNION ALL SELECT site_id, 'backup_files' FROM backup_files
), watched AS (
    SELECT DISTINCT site_id, unnest(['execution_flows', 'scheduler_replies', 'backup_files']) AS table_name
    FROM count_history
)
SELECT *, {{exact_ratio}} / 10000 AS ratio
FROM (
    SELECT site_id, table_name, DATE '2024-04-01' AS statistics_date,
           (SELECT count(*) FROM all_rows r WHERE r.site_id = w.site_id AND r.table_name = w.table_name) AS table_cnt,
           coalesce(p.table_cnt, 0) AS previous_cnt
    FROM watched w
    LEFT JOIN (FROM {{latest_count_per_day}} WHERE statistics_date = DATE '2024-03-31') AS p USING (site_id, table_name)
)
