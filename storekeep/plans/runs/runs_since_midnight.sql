SELECT exec_id, r.site_id, r.flow_id, outcome, status_label, shown.start_time AS started, shown.end_time AS ended
FROM {{labelled_runs}} AS r JOIN {{format_run_times}} AS shown USING (exec_id)
WHERE r.start_time >= epoch_ms(TIMESTAMP '2024-03-31')
