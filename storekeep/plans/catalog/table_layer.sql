SELECT table_id, site_id, platform, schema_name, table_name, layer,
       CASE WHEN starts_with(table_name, layer)
            THEN list_position(['ods', 'dwd', 'dim', 'dws', 'dm', 'app', 'tmp'], layer) ELSE 8 END AS layer_rank
FROM {{listed_tables}}
