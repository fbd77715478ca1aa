SELECT * FROM {{project_dimension_refresh}} WHERE cron_expression <> ''
