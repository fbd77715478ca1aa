WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY site_id ORDER BY platform) AS a,
              dense_rank() OVER (PARTITION BY site_id, platform ORDER BY schema_name) AS b,
              dense_rank() OVER (PARTITION BY site_id, platform, schema_name ORDER BY table_name) AS c
    FROM catalog_tables
), headings AS (
    SELECT site_id, [a] AS counters, platform AS title FROM ranked
    UNION SELECT site_id, [a, b], schema_name FROM ranked
    UNION SELECT site_id, [a, b, c], table_name FROM ranked
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY counters) AS pos, len(counters)::INT AS heading_level,
       title, array_to_string(counters, '.') AS outline_no, outline_no || ' ' || title AS numbered_title
FROM headings
