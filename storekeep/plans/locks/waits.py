"""Reports on lock waits and blocking sessions. These jobs never terminate a session."""

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import locks
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables

_BLOCKING_PAIR_INPUTS = ("lock_samples", "session_samples", "catalog_tables")


def lock_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every waiting lock with each granted lock on the same table, showing both users and queries."""
    return locks.explode_lock_pairs(
        locks.wait_pairs(*read_tables(spark, data_dir, *_BLOCKING_PAIR_INPUTS))
    )


def lock_kill_list(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """List the blocking sessions in each poll.

    The list is written to ``sessions_to_end``, and the supporting waiter/holder pairs to ``lock_waits``.
    """
    locks_df, sessions_df, tables_df = read_tables(
        spark, data_dir, *_BLOCKING_PAIR_INPUTS
    )
    output = JobOutput(spark, out_dir)
    pairs_df = output.publish(
        "lock_waits", locks.wait_pairs(locks_df, sessions_df, tables_df)
    )
    return output.publish(
        "sessions_to_end", locks.blocking_sessions(pairs_df, sessions_df)
    )


def lock_root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blockers of each blocking chain, to minimize the number of sessions to terminate."""
    return locks.root_blockers(read_table(spark, data_dir, "lock_samples"))


def deadlock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of deadlocked sessions, which form cycles in the wait-for graph."""
    return locks.deadlock_groups(read_table(spark, data_dir, "lock_samples"))


def lock_hotspots(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Rank each site's ``top`` tables by the number of observed lock waits."""
    return locks.find_lock_hotspots(
        *read_tables(spark, data_dir, "lock_samples", "catalog_tables"), top
    )
