SELECT site_id, table_name, platform AS source, table_id, layer
FROM {{listed_tables}} AS t
SEMI JOIN {{live_tables}} AS live USING (table_id)
ANTI JOIN (FROM {{book_entries}} WHERE book = 'script') AS known USING (site_id, table_name)
WHERE CASE platform WHEN 'hive' THEN NOT list_contains(lists, 'hive_deny') ELSE list_contains(lists, 'gp_allow') END
QUALIFY row_number() OVER (PARTITION BY site_id, table_name ORDER BY platform = 'hive' DESC) = 1
