"""Jobs that analyze workflow runs and their logs."""
