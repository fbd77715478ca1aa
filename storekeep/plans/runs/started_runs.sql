SELECT *, epoch_ms(start_time)::DATE AS run_day FROM execution_flows WHERE start_time >= 0
