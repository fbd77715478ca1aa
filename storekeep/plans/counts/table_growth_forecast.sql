WITH daily AS (
    SELECT table_id, read_at::DATE - DATE '2024-02-01' AS x, last(size ORDER BY read_at, size)::HUGEINT AS y
    FROM {{valid_size_readings}} GROUP BY ALL
), sums AS (
    SELECT table_id, count(*) AS points, sum(x) AS sx, sum(y) AS sy,
           points * sum(x * y) - sx * sy AS rise, points * sum(x * x) - sx * sx AS run
    FROM daily GROUP BY table_id HAVING points >= 7
)
SELECT table_id, points, rise / run AS bytes_per_day,
       greatest((sy * run + rise * (89 * points - sx)) // points / run, 0) AS forecast_size
FROM sums
