SELECT site_id, run_day, succeeded, running, not_succeeded FROM {{daily_run_health}}
