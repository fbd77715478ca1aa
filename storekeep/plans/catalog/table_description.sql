SELECT site_id, table_name, table_id IS NOT NULL AS found, coalesce(table_comment, '') AS table_desc
FROM (SELECT DISTINCT site_id, entry AS table_name FROM name_lists WHERE list_name = 'count_watch') AS watched
LEFT JOIN {{described_tables}} AS described USING (site_id, table_name)
WHERE table_name IS NOT NULL
