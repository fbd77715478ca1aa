SELECT site_id, table_name, 'no_columns' AS reason
FROM {{listed_tables}} AS t ANTI JOIN {{described_tables}} AS described USING (table_id)
WHERE platform = 'gp' AND schema_name = 'public' AND NOT list_contains(lists, 'manual_deny')
UNION ALL
SELECT site_id, table_name, 'no_manual_entry' FROM {{book_entries}}
GROUP BY site_id, table_name HAVING bool_or(book = 'script') AND NOT bool_or(book = 'manual')
UNION ALL
SELECT site_id, table_name, 'no_live_table' FROM {{script_entries}} WHERE table_id IS NULL
