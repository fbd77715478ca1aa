SELECT *, {{chat_payload}} AS payload
FROM (
    SELECT * EXCLUDE (alert), {{health_message}} AS message
    FROM {{daily_run_health}} AS health
    LEFT JOIN (SELECT site_id, run_day, count(*) AS expected_flows FROM {{next_day_flows}} GROUP BY ALL) AS expected
        USING (site_id, run_day)
    WHERE alert
)
