SELECT * REPLACE (
    strftime(epoch_ms(submit_time), '%Y-%m-%d %H:%M:%S') AS submit_time,
    strftime(epoch_ms(start_time), '%Y-%m-%d %H:%M:%S') AS start_time,
    CASE end_time WHEN -1 THEN '-1' ELSE strftime(epoch_ms(end_time), '%Y-%m-%d %H:%M:%S') END AS end_time)
FROM execution_flows
