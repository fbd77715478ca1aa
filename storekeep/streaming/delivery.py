"""Delivery of queued alerts to a chat webhook."""

import time
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    element_at,
    least,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from storekeep.functions.times import epoch_ms_to_local
from storekeep.sources.outbox import OUTBOX_SCHEMA
from storekeep.sources.versioned import VersionedTable
from storekeep.sources.webhook import Sender
from storekeep.streaming.base import TableStream
from storekeep.workspace import materialize

_ATTEMPTS_SCHEMA = "array<struct<tried_ms: bigint, error: string>>"

# The ledger is partitioned by the commit that closed each alert, so a delivery pass reads only pending alerts.
_PENDING = 0

# Wait briefly after the first retry is due, so alerts that failed together are retried in one pass.
_GATHER_MS = 5000


class Clock(Protocol):
    """The subset of the ``time`` module used for delivery."""

    def time(self) -> float:
        """Return the seconds since the epoch."""

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""


class AlertDeliveryStream(TableStream):
    """Sends each outbox alert with up to ``max_tries`` attempts, ``retry_seconds`` apart, and records every attempt.

    Retries are scheduled through the ledger rather than inside a task, so they block neither executors nor other
    alerts. At most ``senders`` tasks send concurrently. Delivery is at-least-once: if a task is lost between sending
    and recording, the alert is resent with the same alert id.
    """

    inputs = ("outbox",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        send: Sender,
        max_tries: int = 3,
        retry_seconds: int = 300,
        senders: int = 4,
        clock: Clock = time,
    ):
        super().__init__(spark, root)
        self._send = send
        self._senders = senders
        self._clock = clock
        self._max_tries = max_tries
        self._retry_ms = retry_seconds * 1000
        schema = (
            f"{OUTBOX_SCHEMA}, tries {_ATTEMPTS_SCHEMA}, state string, closed_in bigint"
        )
        self._ledger = VersionedTable(
            spark, f"{self.root}/ledger", schema, col("closed_in")
        )

    def prepare(self, alerts: DataFrame) -> DataFrame:
        """Initialize each alert with an empty attempt history.

        Spark runs a micro-batch only when there is new input. The union with a rate source, whose rows are all
        filtered out, forces a batch on every trigger so that retries run even when no alerts arrive.
        """
        unsent = alerts.select(
            "alert_id",
            "topic",
            "site_id",
            "payload",
            array().cast(_ATTEMPTS_SCHEMA).alias("tries"),
        )
        heartbeat = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return unsent.unionByName(
            heartbeat.filter(col("value") < 0).select(), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Send the batch's alerts and any pending alerts due for retry. Already committed batches are skipped."""
        if not self._ledger.has_batch(batch_id):
            self._try_due(self._pending().unionByName(batch_df), batch_id)

    def catch_up(self, alerts: DataFrame) -> DataFrame:
        """Drain the outbox and retry until every alert is 'delivered' or 'failed'."""
        self.start(alerts).awaitTermination()
        next_retry = least(F.min(self._due_ms()) + _GATHER_MS, F.max(self._due_ms()))
        while (next_retry_ms := self._pending().agg(next_retry).first()[0]) is not None:
            self._clock.sleep(max(0, next_retry_ms - self._now_ms()) / 1000)
            self.retry_due()
        return self.read()

    def retry_due(self) -> None:
        """Retry the pending alerts that are due. Must not be called while the stream is running."""
        self._try_due(self._pending(), None)

    def read(self) -> DataFrame:
        """Return one row per attempt, with its ``try_no``, timestamp, ``error`` and the alert's current ``state``."""
        return (
            self._ledger.read()
            .select("*", posexplode("tries").alias("pos", "try"))
            .select(
                "alert_id",
                "topic",
                "site_id",
                (col("pos") + 1).alias("try_no"),
                epoch_ms_to_local(col("try.tried_ms")).alias("tried_at"),
                col("try.error").isNull().alias("accepted"),
                "try.error",
                "state",
                "payload",
            )
        )

    def _pending(self) -> DataFrame:
        return self._ledger.read([str(_PENDING)]).drop("state", "closed_in")

    def _now_ms(self) -> int:
        return round(self._clock.time() * 1000)

    def _due_ms(self) -> Column:
        return array_max("tries.tried_ms") + self._retry_ms

    def _try_due(self, alerts: DataFrame, batch_id: int | None) -> None:
        is_due = (size("tries") == 0) | (self._due_ms() <= self._now_ms())
        if alerts.filter(is_due).isEmpty():
            return
        state = (
            when(element_at("tries", -1)["error"].isNull(), "delivered")
            .when(size("tries") >= self._max_tries, "failed")
            .otherwise("pending")
        )
        closed_in = (
            when(state == "pending", _PENDING)
            .otherwise(self._ledger.version().number + 1)
            .cast("bigint")
        )
        ledger = self._posted(alerts.filter(is_due)).unionByName(alerts.filter(~is_due))
        self._ledger.replace(
            [str(_PENDING)],
            ledger.withColumns({"state": state, "closed_in": closed_in}),
            batch_id,
        )

    def _posted(self, alerts: DataFrame) -> DataFrame:
        """Send each alert once and record the attempt. Results are materialized so re-evaluation does not resend."""
        send, clock = self._send, self._clock

        def send_alerts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                timestamps_ms, errors = [], []
                for alert in batch.to_pylist():
                    try:
                        send(
                            alert["alert_id"], alert["payload"], len(alert["tries"]) + 1
                        )
                        errors.append(None)
                    except Exception as error:
                        errors.append(f"{type(error).__name__}: {error}")
                    timestamps_ms.append(round(clock.time() * 1000))
                timestamped_batch = batch.append_column(
                    "tried_ms", pa.array(timestamps_ms, pa.int64())
                )
                yield timestamped_batch.append_column(
                    "error", pa.array(errors, pa.string())
                )

        schema = StructType(
            [*alerts.schema, *StructType.fromDDL("tried_ms bigint, error string")]
        )
        results = materialize(
            alerts.repartition(self._senders, "alert_id").mapInArrow(
                send_alerts, schema
            )
        )
        return results.withColumn(
            "tries", array_append("tries", struct("tried_ms", "error"))
        ).select(*alerts.columns)
