"""Streaming jobs for lock and session samples."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from storekeep.operators.locks import (
    LOCKED_RELATION_KEY,
    SESSION_KEY,
    SNAPSHOT_KEY,
    relation_locks,
    wait_pairs,
)
from storekeep.operators.skew import filter_by_keys, shuffled_join
from storekeep.sources.versioned import VersionedTable
from storekeep.streaming.base import TableStream, day_bucket_partition
from storekeep.workspace import materialize

_SNAPSHOT_SCHEMA = "site_id bigint, sampled_at timestamp_ntz"


class BlockingSessionStream(TableStream):
    """Records each pair of a waiting session and another session blocking it, once all its input rows have arrived.

    A pair needs two lock rows and two session rows, which may arrive in different batches of the two streams.
    All samples are retained, and each batch recomputes the pairs for the snapshots it affects.
    """

    inputs = ("lock_samples", "session_samples")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        samples_ddl = "pid bigint, relation bigint, granted boolean, usename string, current_query string"
        pairs_ddl = "w_pid bigint, l_pid bigint, w_user string, l_user string, locking_query string"
        day = col("sampled_at").cast("date")
        self._samples = VersionedTable(
            spark, f"{self.root}/samples", f"{_SNAPSHOT_SCHEMA}, {samples_ddl}", day
        )
        self._pairs = VersionedTable(
            spark,
            f"{self.root}/blocking_pairs",
            f"{_SNAPSHOT_SCHEMA}, {pairs_ddl}",
            day,
        )

    def prepare(self, locks: DataFrame, sessions: DataFrame) -> DataFrame:
        """Union the lock and session streams. Session rows have a null ``granted``."""
        session_details = sessions.select(*SESSION_KEY, "usename", "current_query")
        return relation_locks(locks).unionByName(
            session_details, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's samples, then the blocking pairs they complete."""
        incoming = materialize(batch_df)
        days = self._samples.partitions_of(incoming)
        if not days:
            return
        # Deduplicate locks, which repeat per mode. Sessions are unique per poll, so avoid shuffling their query text.
        new_locks = relation_locks(incoming).distinct()
        new_sessions = incoming.filter(col("relation").isNull())
        self._samples.append(
            new_locks.unionByName(new_sessions, allowMissingColumns=True), batch_id
        )
        samples = filter_by_keys(
            self._samples.read(days), incoming.select(*SNAPSHOT_KEY)
        )
        locks = _filter_contended_locks(samples)
        sessions = samples.filter(col("granted").isNull())
        join_keys = [*SNAPSHOT_KEY, "w_pid", "l_pid"]
        existing = self._pairs.read(days)
        pairs = (
            wait_pairs(locks, sessions)
            .filter(~col("is_self"))
            .select(*existing.columns)
            .distinct()
        )
        self._pairs.append(
            pairs.join(existing, join_keys, "left_anti").select(*existing.columns),
            batch_id,
        )
        self._samples.compact()
        self._pairs.compact()

    def read(self) -> DataFrame:
        """Return one row per snapshot, waiter and lock holder."""
        return self._pairs.read()


class WaitEpisodeStream(TableStream):
    """Groups each session's lock waits on a relation into episodes with no gap longer than ``max_pause``.

    Each new poll starts as a single-poll episode and is merged with adjacent stored episodes, so a late poll can
    combine two episodes into one. Only waiters in the batch are merged, and only partitions that gain or lose an
    episode are rewritten.
    """

    inputs = ("lock_samples",)

    _WAITER = ("site_id", "pid", "relation")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_pause: timedelta = timedelta(minutes=3),
        long_wait: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, root)
        self._max_pause = max_pause
        self._long_wait = long_wait
        key_ddl = "site_id bigint, pid bigint, relation bigint"
        polls_ddl = f"{key_ddl}, sampled_at timestamp_ntz"
        episodes_ddl = f"{key_ddl}, first_seen timestamp_ntz, last_seen timestamp_ntz, polls bigint, long_wait boolean"
        self._polls = VersionedTable(
            spark, f"{self.root}/polls", polls_ddl, col("sampled_at").cast("date")
        )
        partition = day_bucket_partition("last_seen")
        self._episodes = VersionedTable(
            spark, f"{self.root}/episodes", episodes_ddl, partition
        )

    def prepare(self, locks: DataFrame) -> DataFrame:
        """Select the polls in which a session was waiting for a relation lock."""
        return (
            relation_locks(locks)
            .filter(~col("granted"))
            .select(*self._WAITER, "sampled_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's new polls into the episodes, and only then mark them as processed."""
        incoming = materialize(batch_df.distinct())
        days = self._polls.partitions_of(incoming)
        if not days:
            return
        new_polls = materialize(
            incoming.join(self._polls.read(days), incoming.columns, "left_anti")
        )
        ts = col("sampled_at")
        intervals = new_polls.select(
            *self._WAITER,
            ts.alias("first_seen"),
            ts.alias("last_seen"),
            lit(1).alias("polls"),
        )
        existing = filter_by_keys(
            self._episodes.read(self._within_reach(intervals)),
            intervals.select(*self._WAITER),
        )
        merged = self._merged(existing.drop("long_wait").unionByName(intervals))
        deltas = merged.withColumn("sign", lit(1)).unionByName(
            existing.withColumn("sign", lit(-1))
        )
        changes = materialize(_net_changes(deltas))
        partitions = self._episodes.partitions_of(changes)
        updated = _net_changes(
            self._episodes.read(partitions)
            .withColumn("sign", lit(1))
            .unionByName(changes)
        )
        self._episodes.replace(partitions, updated.drop("sign"), batch_id)
        self._polls.append(new_polls, batch_id)
        self._polls.compact()

    def _within_reach(self, intervals: DataFrame) -> list[str]:
        """List each affected bucket's partitions from the lookback day on, as episodes are partitioned by end date."""
        lookback = timedelta(self._max_pause.days + 1)
        min_days = {}
        for day, bucket in (
            name.split("_") for name in self._episodes.partitions_of(intervals)
        ):
            min_days.setdefault(
                bucket, (date.fromisoformat(day) - lookback).isoformat()
            )
        partitions = (name.split("_") for name in self._episodes.version().folders)
        return [
            f"{day}_{bucket}"
            for day, bucket in partitions
            if bucket in min_days and day >= min_days[bucket]
        ]

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are at most ``max_pause`` apart. A waiter has at most one per poll."""
        window = Window.partitionBy(*self._WAITER).orderBy("first_seen")
        gap_cutoff = (
            F.max("last_seen").over(window.rowsBetween(Window.unboundedPreceding, -1))
            + self._max_pause
        )
        return (
            intervals.withColumn("opens", col("first_seen") > gap_cutoff)
            .withColumn("episode", count_if("opens").over(window))
            .groupBy(*self._WAITER, "episode")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("polls").alias("polls"),
            )
            .drop("episode")
            .withColumn(
                "long_wait", col("last_seen") >= col("first_seen") + self._long_wait
            )
        )

    def read(self) -> DataFrame:
        """Return all episodes, including those still in progress."""
        return self._episodes.read()


def _filter_contended_locks(samples: DataFrame) -> DataFrame:
    """Keep locks on relations that have a waiter. Only these can form a pair or need their session's query."""
    locks = relation_locks(samples)
    contended_relations = (
        locks.filter(~col("granted")).select(*LOCKED_RELATION_KEY).distinct()
    )
    return materialize(
        shuffled_join(locks, contended_relations, LOCKED_RELATION_KEY, "left_semi")
    )


def _net_changes(df: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    return (
        df.groupBy(*df.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
