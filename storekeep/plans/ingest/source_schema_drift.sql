WITH pairs AS (
    SELECT s.site_id, s.table_name, s.table_id AS source_id, t.table_id AS target_id
    FROM {{listed_tables}} AS s
    LEFT JOIN catalog_tables t
        ON t.site_id = s.site_id AND t.platform = 'hive' AND t.schema_name = 'dw'
       AND t.table_name = 'ods_' || lower(s.table_name) || '_dd_f'
    WHERE s.platform = 'mysql' AND s.schema_name = 'front' AND NOT list_contains(lists, 'ingest_deny')
      AND s.table_id IN (SELECT table_id FROM catalog_columns)
), named AS (
    SELECT table_id, lower(column_name) AS name, data_type, column_type FROM catalog_columns
    WHERE name NOT IN ('data_create_time', 'data_last_upd_time')
    QUALIFY row_number() OVER (PARTITION BY table_id, name ORDER BY ordinal) = 1
), expected AS (
    SELECT site_id, table_name, name, CASE data_type WHEN 'int' THEN 'int' ELSE 'string' END AS expected_type
    FROM pairs JOIN named ON table_id = source_id WHERE target_id IS NOT NULL
), actual AS (
    SELECT site_id, table_name, name, column_type AS actual_type FROM pairs JOIN named ON table_id = target_id
)
SELECT site_id, table_name, name AS column_name,
       CASE WHEN actual_type IS NULL THEN 'column_added' WHEN expected_type IS NULL THEN 'column_dropped'
            ELSE 'type_changed' END AS drift,
       expected_type, actual_type
FROM expected FULL JOIN actual USING (site_id, table_name, name)
WHERE expected_type IS DISTINCT FROM actual_type
UNION ALL
SELECT site_id, table_name, '', 'table_missing', NULL, NULL FROM pairs WHERE target_id IS NULL
