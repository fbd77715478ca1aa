WITH readings AS (
    SELECT table_id, create_time,
           coalesce(try_cast(regexp_extract(total_records, '^-?[0-9]+$') AS BIGINT), 0) AS records,
           coalesce(try_cast(regexp_extract(total_size, '^-?[0-9]+$') AS BIGINT), 0) AS size
    FROM data_grow_info
    QUALIFY row_number() OVER (PARTITION BY table_id, create_time ORDER BY records DESC, size DESC) = 1
)
SELECT t.table_id, coalesce(b.records, 0) AS records_before, coalesce(b.size, 0) AS size_before,
       coalesce(a.records, 0) AS records_after, coalesce(a.size, 0) AS size_after,
       try_cast(records_after::HUGEINT - records_before AS BIGINT) AS records_growth,
       try_cast(size_after::HUGEINT - size_before AS BIGINT) AS size_growth
FROM catalog_tables t
LEFT JOIN readings b ON b.table_id = t.table_id AND b.create_time = '2024-03-30 00:00:00'
LEFT JOIN readings a ON a.table_id = t.table_id AND a.create_time = '2024-03-31 00:00:00'
WHERE platform = 'hive'
