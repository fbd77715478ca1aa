SELECT site_id, table_name, table_id, table_comment FROM {{listed_tables}}
WHERE platform = 'gp' AND schema_name = 'public' AND list_contains(lists, 'gp_allow')
