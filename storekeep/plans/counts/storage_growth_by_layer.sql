WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS size_day
), carried AS (
    SELECT table_id, size_day, last(size ORDER BY read_at, size) AS size
    FROM {{valid_size_readings}} AS readings JOIN calendar ON read_at::DATE <= size_day
    GROUP BY ALL
)
SELECT site_id, layer, size_day, count(*) AS table_count, sum(size)::BIGINT AS total_size,
       total_size - lag(total_size) OVER (PARTITION BY site_id, layer ORDER BY size_day) AS growth
FROM carried JOIN {{listed_tables}} AS t USING (table_id)
GROUP BY site_id, layer, size_day
