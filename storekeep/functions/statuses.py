"""The scheduler's run status codes."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, when

RUNNING = 30
SUCCEEDED = 50
KILLED = 60
FAILED = 70
FAILED_FINISHING = 80

# Maps status codes to the labels shown in reports.
STATUS_LABELS = {
    10: "Ready",
    20: "Preparing",
    30: "Running",
    40: "Paused",
    50: "Succeed",
    55: "Killing",
    60: "Killed",
    70: "Failed",
    80: "Failed Finishing",
    90: "Skipped",
    100: "Disabled",
    110: "Queued",
    120: "Failed, treated as success",
    125: "Cancelled",
}

OUTCOMES = ("succeeded", "running", "not_succeeded")


def status_label(status: Column) -> Column:
    """Return the label for a status code, or null if the code is unknown."""
    labels = create_map(*(lit(item) for pair in STATUS_LABELS.items() for item in pair))
    return try_element_at(labels, status)


def status_outcome(status: Column) -> Column:
    """Map a status code to one of :data:`OUTCOMES`. Queued, skipped, unknown and null all map to ``not_succeeded``."""
    return (
        when(status == SUCCEEDED, "succeeded")
        .when(status == RUNNING, "running")
        .otherwise("not_succeeded")
    )
