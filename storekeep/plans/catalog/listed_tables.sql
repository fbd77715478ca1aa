-- Every catalog table with its layer and the names of its site's lists that have it as an entry.
SELECT t.*,
       coalesce(nullif(regexp_extract(table_name, '^(ods|dwd|dim|dws|dm|app)'), ''), 'tmp') AS layer,
       coalesce(lists, []) AS lists
FROM catalog_tables t
LEFT JOIN (SELECT site_id, entry AS table_name, list(list_name) AS lists FROM name_lists GROUP BY ALL) AS entries
    USING (site_id, table_name)
