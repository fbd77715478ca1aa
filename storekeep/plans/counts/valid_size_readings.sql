SELECT table_id,
       try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS read_at,
       try_cast(total_size AS BIGINT) AS size
FROM data_grow_info
WHERE strftime(read_at, '%Y-%m-%d %H:%M:%S') = create_time AND regexp_full_match(total_size, '[0-9]{1,15}')
