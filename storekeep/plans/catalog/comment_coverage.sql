SELECT site_id, coalesce(t.platform, 'ALL') AS platform, coalesce(t.layer, 'ALL') AS layer,
       count(DISTINCT table_id) AS table_count,
       count(DISTINCT table_id) FILTER (table_comment <> '') AS commented_tables,
       count(ordinal) AS column_count,
       count(*) FILTER (column_comment <> '') AS commented_columns,
       commented_columns / nullif(column_count, 0) AS coverage
FROM {{listed_tables}} AS t LEFT JOIN (FROM catalog_columns WHERE ordinal >= 0) AS c USING (table_id)
GROUP BY site_id, ROLLUP (t.platform, t.layer)
