SELECT site_id, captured_at::DATE + 1 AS run_day, flow_id,
       last(next_start ORDER BY captured_at, reply_id, pos) AS next_start
FROM {{extract_schedule_rows}}
WHERE starts_with(next_start, (captured_at::DATE + 1)::VARCHAR)
GROUP BY ALL
