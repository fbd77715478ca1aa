"""Jobs that process captured scheduler responses: projects, schedules and requests."""
