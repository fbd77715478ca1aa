WITH stored AS (
    SELECT *, list_filter(params, lambda p: p.param_key = 'numRows')[-1].param_value AS records,
              list_filter(params, lambda p: p.param_key = 'rawDataSize')[-1].param_value AS size
    FROM catalog_tables WHERE platform = 'hive'
)
SELECT table_id, site_id, schema_name, table_name,
       coalesce(try_cast(regexp_extract(records, '^[0-9]+$') AS BIGINT), 0) AS total_records,
       coalesce(try_cast(regexp_extract(size, '^[0-9]+$') AS BIGINT), 0) AS total_size
FROM stored
