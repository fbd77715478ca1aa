"""Streaming jobs for workflow runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from storekeep.functions.json_text import chat_payload
from storekeep.functions.statuses import FAILED, FAILED_FINISHING, KILLED
from storekeep.functions.text import render_template
from storekeep.operators.ordering import latest_by
from storekeep.operators.runs import (
    FLOW_DAY_KEY,
    RUN_ORDER,
    outcome_counts,
    started_runs,
)
from storekeep.sources.outbox import Outbox, alert_id
from storekeep.sources.versioned import VersionedTable
from storekeep.streaming.base import TableStream, day_bucket_partition, month_partition
from storekeep.workspace import materialize

FAILURE_MESSAGE_TEMPLATE = "[site {site_id}] Flow {flow_id} of project {project_name} failed on {run_day} (run {exec_id})"


class RunHealthStream(TableStream):
    """Maintains each site's daily counts of succeeded, running and unsuccessful flows.

    The latest run per flow and day is stored, and only a newer run replaces it. Runs are partitioned by day and
    counts by month, both also by site bucket. Each batch recomputes and rewrites only the affected partitions.
    """

    inputs = ("execution_flows",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        latest_ddl = "site_id bigint, run_day date, flow_id string, start_time bigint, exec_id bigint, status int"
        health_ddl = "site_id bigint, run_day date, succeeded bigint, running bigint, not_succeeded bigint"
        self._latest = VersionedTable(
            spark,
            f"{self.root}/latest_runs",
            latest_ddl,
            day_bucket_partition("run_day"),
        )
        health_partition = day_bucket_partition(trunc("run_day", "month"))
        self._health = VersionedTable(
            spark, f"{self.root}/run_health", health_ddl, health_partition
        )

    def prepare(self, runs: DataFrame) -> DataFrame:
        """Select started runs, keeping only the columns that determine a flow's state."""
        return started_runs(runs).select(*FLOW_DAY_KEY, *RUN_ORDER, "status")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's latest runs and recompute the counts for the affected partitions."""
        latest_runs = materialize(latest_by(batch_df, FLOW_DAY_KEY, RUN_ORDER))
        if day_partitions := self._latest.upsert(
            latest_runs, FLOW_DAY_KEY, RUN_ORDER, batch_id
        ):
            month_partitions = set(map(month_partition, day_partitions))
            unchanged = self._health.read(month_partitions).filter(
                ~day_bucket_partition("run_day").isin(day_partitions)
            )
            recomputed = outcome_counts(self._latest.read(day_partitions)).drop(
                "failed_flows"
            )
            self._health.replace(
                month_partitions, unchanged.unionByName(recomputed), batch_id
            )

    def read(self) -> DataFrame:
        """Return the counts per site and day."""
        return self._health.read()


class FailureOutboxStream(TableStream):
    """Queues one alert per flow and day, in the batch containing its first failure, however late that arrives.

    Raised alerts are partitioned by day, and each batch is deduplicated against only the days it covers. This
    avoids unbounded streaming state.
    """

    inputs = ("execution_flows",)

    _TOPIC = "flow_failure"
    _KEY = ("site_id", "run_day", "project_name", "flow_id")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "site_id bigint, run_day date, project_name string, flow_id string, exec_id bigint, batch_id bigint"
        self._raised = VersionedTable(
            spark, f"{self.root}/raised", schema, col("run_day")
        )
        self.outbox = Outbox(spark, f"{self.root}/outbox")

    def prepare(self, runs: DataFrame) -> DataFrame:
        """Select started runs that failed or were killed."""
        failures = runs.filter(col("status").isin(KILLED, FAILED, FAILED_FINISHING))
        return started_runs(failures).select(*self._KEY, "exec_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record new failures, then queue their alerts. Only a replay needs deduplicating against the outbox."""
        failures = materialize(
            batch_df.groupBy(*self._KEY).agg(F.min("exec_id").alias("exec_id"))
        )
        days = self._raised.partitions_of(failures)
        is_replay = self._raised.has_batch(batch_id)
        new_failures = failures.join(
            self._raised.read(days), list(self._KEY), "left_anti"
        )
        self._raised.append(
            new_failures.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        alerts = self._with_payload(
            self._raised.read(days).filter(col("batch_id") == batch_id)
        )
        alerts_with_id = alerts.withColumn(
            "alert_id", alert_id(self._TOPIC, *self._KEY)
        )
        self.outbox.queue(self._TOPIC, alerts_with_id, known_new=not is_replay)
        self._raised.compact()

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._with_payload(self._raised.read())

    def _with_payload(self, alerts: DataFrame) -> DataFrame:
        fields = [*self._KEY, "exec_id"]
        message = render_template(
            FAILURE_MESSAGE_TEMPLATE, **{name: name for name in fields}
        )
        return alerts.select(*fields, chat_payload(message).alias("payload"))
