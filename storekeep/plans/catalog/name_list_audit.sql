WITH entries AS (
    SELECT DISTINCT site_id, list_name, entry,
           regexp_replace(entry, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           CASE WHEN list_name IN ('ingest_deny', 'mysql_allow') THEN 'mysql.front'
                WHEN list_name = 'hive_deny' THEN 'hive.dw'
                WHEN list_name IN ('gp_allow', 'manual_deny', 'count_watch') THEN 'gp.public' END AS scope
    FROM name_lists WHERE entry IS NOT NULL AND scope IS NOT NULL
)
SELECT e.site_id, list_name, entry,
       CASE WHEN min(table_name) IS NULL THEN 'unknown' WHEN min(table_name) = trimmed THEN 'padding' ELSE 'case' END
           AS problem,
       min(table_name) AS meant_table
FROM entries e
LEFT JOIN catalog_tables t
    ON t.site_id = e.site_id AND platform || '.' || schema_name = scope
   AND lower(regexp_replace(table_name, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) = lower(trimmed)
GROUP BY e.site_id, list_name, entry, trimmed
HAVING bool_or(table_name = entry) IS NOT TRUE
