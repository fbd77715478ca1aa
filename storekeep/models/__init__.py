"""Models trained on run history and job logs with Spark aggregations and MLlib."""
