SELECT table_id, site_id, platform, schema_name, table_name, count(ordinal) AS columns
FROM catalog_tables LEFT JOIN catalog_columns USING (table_id)
GROUP BY ALL
