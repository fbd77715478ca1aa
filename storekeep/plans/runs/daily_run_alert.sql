WITH latest AS (
    SELECT * FROM execution_flows
    WHERE start_time >= epoch_ms(TIMESTAMP '2024-03-31')
    QUALIFY row_number() OVER (PARTITION BY site_id, flow_id ORDER BY start_time DESC, exec_id DESC) = 1
), health AS (
    SELECT site_id, DATE '2024-03-31' AS run_day,
           count(*) FILTER (status = 50) AS succeeded,
           count(*) FILTER (status = 30) AS running,
           count(*) - succeeded - running AS not_succeeded,
           string_agg(flow_id, chr(10) ORDER BY flow_id) FILTER (coalesce(status, 0) NOT IN (30, 50)) AS failed_flows
    FROM latest GROUP BY site_id
), expected AS (
    SELECT site_id, count(*) AS expected_flows FROM {{next_day_flows}} WHERE run_day = DATE '2024-03-31' GROUP BY 1
)
SELECT * EXCLUDE (run_day), {{chat_payload}} AS payload
FROM (
    SELECT *, {{health_message}} AS message
    FROM health LEFT JOIN expected USING (site_id)
    WHERE not_succeeded > 0
)
