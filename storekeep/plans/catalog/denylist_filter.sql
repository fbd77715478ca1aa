SELECT site_id, table_name, table_id, table_comment FROM {{listed_tables}}
WHERE platform = 'mysql' AND schema_name = 'front' AND NOT list_contains(lists, 'ingest_deny')
