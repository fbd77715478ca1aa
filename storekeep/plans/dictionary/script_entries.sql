-- The script book's entries, each with the id, platform and comment of its live table if it has one.
SELECT e.*, live.table_id, live.platform, live.table_comment AS live_comment
FROM {{book_entries}} AS e
LEFT JOIN {{live_tables}} AS live
    ON live.site_id = e.site_id AND live.table_name = e.table_name
   AND live.platform = CASE lower(e.table_type) WHEN 'gp' THEN 'gp' ELSE 'hive' END
WHERE book = 'script'
