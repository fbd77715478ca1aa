WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY table_id) AS size
    FROM (SELECT DISTINCT table_id, lower(column_name) AS name FROM catalog_columns WHERE ordinal >= 0) AS c
    JOIN catalog_tables USING (table_id)
)
SELECT a.table_id AS table_id_a, b.table_id AS table_id_b, site_id, a.table_name AS name_a, b.table_name AS name_b,
       count(*) AS shared_columns, count(*) / (a.size + b.size - count(*)) AS similarity
FROM names a JOIN names b USING (site_id, platform, schema_name, name)
WHERE a.table_id < b.table_id
GROUP BY a.table_id, b.table_id, site_id, a.table_name, b.table_name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
