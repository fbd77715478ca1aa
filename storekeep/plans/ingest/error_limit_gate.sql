WITH checked AS (
    SELECT table_id,
           create_time IS DISTINCT FROM strftime(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
           OR (total_records IS NOT NULL AND try_cast(regexp_extract(total_records, '^-?[0-9]+$') AS BIGINT) IS NULL)
           OR (total_size IS NOT NULL AND try_cast(regexp_extract(total_size, '^-?[0-9]+$') AS BIGINT) IS NULL) AS bad
    FROM data_grow_info
)
SELECT table_id, count(*) AS total_rows, count(*) FILTER (bad) AS bad_rows, bad_rows / total_rows AS bad_share,
       50 * bad_rows <= total_rows AS within_share, bad_rows = 0 AS passed,
       CASE WHEN passed THEN total_rows ELSE 0 END AS loaded_rows
FROM checked GROUP BY table_id
