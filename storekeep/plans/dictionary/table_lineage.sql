WITH RECURSIVE feeds AS (
    SELECT DISTINCT site_id, table_name,
           regexp_replace(piece, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS feeder
    FROM (SELECT *, unnest(string_split_regex(source_table, '[,，\n]')) AS piece
          FROM {{book_entries}} WHERE book = 'manual')
    WHERE feeder NOT IN ('', table_name)
), chains (site_id, table_name, upstream_table, distance) USING KEY (site_id, table_name, upstream_table) AS (
    SELECT site_id, table_name, feeder, 1 FROM feeds
    UNION ALL
    SELECT DISTINCT c.site_id, c.table_name, f.feeder, c.distance + 1
    FROM chains c
    JOIN feeds f ON f.site_id = c.site_id AND f.table_name = c.upstream_table
    ANTI JOIN recurring.chains known
        ON known.site_id = c.site_id AND known.table_name = c.table_name AND known.upstream_table = f.feeder
)
SELECT *, NOT EXISTS (FROM feeds f WHERE f.site_id = c.site_id AND f.table_name = c.upstream_table) AS is_origin
FROM chains c WHERE table_name <> upstream_table
