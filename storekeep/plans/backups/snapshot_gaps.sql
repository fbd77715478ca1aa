WITH present AS (
    SELECT DISTINCT site_id, dataset, folder_day FROM {{dated_backup_files}}
    WHERE file_path IS NOT NULL AND size_bytes > 0
), due AS (
    SELECT site_id, dataset,
           unnest(generate_series(min(folder_day), DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS folder_day
    FROM present GROUP BY site_id, dataset
), absent AS (
    SELECT *, folder_day - row_number() OVER (PARTITION BY site_id, dataset ORDER BY folder_day)::INT AS stretch
    FROM (FROM due EXCEPT FROM present)
)
SELECT site_id, dataset, min(folder_day) AS gap_start, max(folder_day) AS gap_end, count(*)::INT AS missing_days,
       gap_end = DATE '2024-03-31' AS ongoing
FROM absent GROUP BY site_id, dataset, stretch
