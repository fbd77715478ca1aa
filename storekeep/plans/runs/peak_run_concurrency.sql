WITH touched AS (
    SELECT *, unnest(generate_series(start_time // 86400000, (end_time - 1) // 86400000)) * 86400000 AS midnight
    FROM execution_flows WHERE start_time >= 0 AND end_time > start_time
), pieces AS (
    SELECT site_id, midnight, greatest(start_time, midnight) AS opens, least(end_time, midnight + 86400000) AS closes
    FROM touched
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY site_id, midnight ORDER BY instant) AS active
    FROM (SELECT site_id, midnight, opens AS instant, 1 AS step, closes - opens AS busy FROM pieces
          UNION ALL SELECT site_id, midnight, closes, -1, 0 FROM pieces)
)
SELECT site_id, epoch_ms(midnight)::DATE AS run_day, max(active)::BIGINT AS peak_runs,
       first(instant ORDER BY active DESC, instant) AS peak_at, sum(busy)::BIGINT AS busy_ms
FROM levels GROUP BY site_id, midnight
