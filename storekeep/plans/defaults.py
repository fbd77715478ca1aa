"""Default job parameters. No job derives its run date from the system clock, so reruns are reproducible."""

from datetime import date, datetime

# The reporting date and the start date of its history.
BUSINESS_DAY = date(2024, 3, 31)
HISTORY_START = date(2024, 2, 1)

# When the nightly jobs for the business day run.
LOAD_TIME = datetime(2024, 4, 1, 2)
RUN_DAY = LOAD_TIME.date()

# Train/test split: models are trained on runs submitted before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 3, 18)

# The source database tables, and the subset excluded from ingestion.
SOURCE_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)
INGEST_DENY_LIST = ("region",)

# The source tables that are large enough to need a key and a split column.
PROFILED_TABLES = ("customer", "supplier", "part", "orders", "lineitem")

# The tables whose row counts are monitored daily.
WATCHED_TABLES = ("execution_flows", "scheduler_replies", "backup_files")
