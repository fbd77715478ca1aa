"""Lock contention analysis over snapshots of the serving database's lock views.

A snapshot is one poll of one site. Within a snapshot, a session with an ungranted lock waits for the sessions that
hold a granted lock on the same relation. Lock modes are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from storekeep.operators.graphs import find_cyclic_components, shortest_distances
from storekeep.operators.ordering import top_n
from storekeep.operators.skew import balanced_join, pairing_join, shuffled_join
from storekeep.workspace import materialize

SNAPSHOT_KEY = ("site_id", "sampled_at")
SESSION_KEY = (*SNAPSHOT_KEY, "pid")
LOCKED_RELATION_KEY = (*SNAPSHOT_KEY, "relation")


def relation_locks(locks: DataFrame) -> DataFrame:
    """Return the locks with a non-null session and relation, dropping the lock mode."""
    valid_locks = locks.filter(col("pid").isNotNull() & col("relation").isNotNull())
    return valid_locks.select(*SESSION_KEY, "relation", "granted")


def _session_lock_counts(locks: DataFrame) -> DataFrame:
    """Count the ``held`` and ``awaited`` locks per session and relation."""
    return (
        relation_locks(locks)
        .groupBy(*SESSION_KEY, "relation")
        .agg(
            count_if("granted").alias("held"),
            count_if(~col("granted")).alias("awaited"),
        )
    )


def _table_names(tables: DataFrame) -> DataFrame:
    qualified_name = concat_ws(".", "schema_name", "table_name")
    return tables.select(
        col("table_id").alias("relation"), qualified_name.alias("table_name")
    )


def wait_pairs(
    locks: DataFrame, sessions: DataFrame, tables: DataFrame | None = None
) -> DataFrame:
    """Pair each waiting session with every lock holder on the same relation, including both users and queries.

    Returns one row per relation, waiter and holder, where ``lock_pairs`` counts the underlying pairs of lock rows.
    Both sessions must have been sampled. If ``tables`` is given, only its relations are included. The join for a
    heavily contended relation is spread across many tasks.
    """
    lock_counts = _session_lock_counts(locks).join(
        sessions.select(*SESSION_KEY, "usename", "current_query"), list(SESSION_KEY)
    )
    if tables is not None:
        lock_counts = lock_counts.join(_table_names(tables), "relation")
    lock_counts = materialize(lock_counts)
    waiters = lock_counts.filter(col("awaited") > 0).drop("held")
    holders = lock_counts.filter(col("held") > 0).drop("awaited", "table_name")
    pairs = pairing_join(
        waiters.withColumnsRenamed(
            {"pid": "w_pid", "usename": "w_user", "current_query": "waiting_query"}
        ),
        holders.withColumnsRenamed(
            {"pid": "l_pid", "usename": "l_user", "current_query": "locking_query"}
        ),
        LOCKED_RELATION_KEY,
    )
    return pairs.withColumns(
        {
            "is_self": col("w_pid") == col("l_pid"),
            "lock_pairs": col("awaited") * col("held"),
        }
    ).drop("awaited", "held")


def explode_lock_pairs(pairs: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Explode :func:`wait_pairs` into one row per pair of lock rows, in chunks of at most ``block_rows``."""
    return (
        pairs.withColumn(
            "left", explode(sequence(col("lock_pairs"), lit(1), lit(-block_rows)))
        )
        .withColumn("repeat", explode(sequence(lit(1), least("left", lit(block_rows)))))
        .select(
            *SNAPSHOT_KEY,
            "table_name",
            "w_pid",
            "w_user",
            "waiting_query",
            "l_pid",
            "l_user",
            "locking_query",
            "is_self",
        )
    )


def blocking_sessions(pairs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each lock holder in :func:`wait_pairs` with its waiter count and its snapshot's blocker count."""
    holders = materialize(
        pairs.groupBy(*SNAPSHOT_KEY, col("l_pid").alias("pid")).agg(
            count_distinct("w_pid").alias("waiters"),
            bool_and("is_self").alias("only_self"),
        )
    )
    return (
        balanced_join(
            holders,
            holders.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("blockers")),
            SNAPSHOT_KEY,
        )
        .join(sessions, list(SESSION_KEY))
        .select(
            *SESSION_KEY, "usename", "current_query", "waiters", "only_self", "blockers"
        )
    )


def find_lock_hotspots(locks: DataFrame, tables: DataFrame, limit: int) -> DataFrame:
    """Return each site's top ``limit`` tables, ranked by snapshots with lock waits and then by total waits."""
    wait_stats = (
        relation_locks(locks)
        .filter(~col("granted"))
        .groupBy(*LOCKED_RELATION_KEY)
        .agg(count_distinct("pid").alias("waiters"))
        .groupBy("site_id", "relation")
        .agg(
            count("*").alias("snapshots"),
            F.sum("waiters").alias("waits"),
            F.max("waiters").alias("max_waiters"),
        )
        .join(_table_names(tables), "relation")
        .withColumnRenamed("relation", "table_id")
    )
    ranked = top_n(
        wait_stats,
        ["site_id"],
        [desc("snapshots"), desc("waits"), asc("table_id")],
        limit,
        "table_rank",
    )
    return ranked.select(
        "site_id",
        "table_rank",
        "table_id",
        "table_name",
        "snapshots",
        "waits",
        "max_waiters",
    )


def _contended_locks(locks: DataFrame) -> DataFrame:
    """Return each session and relation where the session ``waits`` for or ``blocks`` another session."""
    lock_counts = _session_lock_counts(locks)
    pid = col("pid")
    holder = when(col("held") > 0, pid)
    waiter = when(col("awaited") > 0, pid)
    contended_relations = (
        lock_counts.groupBy(*LOCKED_RELATION_KEY)
        .agg(count(holder).alias("holders"), count(waiter).alias("waiters"))
        .filter((col("holders") > 0) & (col("waiters") > 0))
    )
    is_waiting = waiter.isNotNull() & (col("holders") > holder.isNotNull().cast("int"))
    is_blocking = holder.isNotNull() & (col("waiters") > waiter.isNotNull().cast("int"))
    return materialize(
        shuffled_join(lock_counts, contended_relations, LOCKED_RELATION_KEY)
        .select(
            *SESSION_KEY,
            "relation",
            is_waiting.alias("waits"),
            is_blocking.alias("blocks"),
        )
        .filter(col("waits") | col("blocks"))
    )


def _relation_wait_edges(contended: DataFrame) -> DataFrame:
    """Build an edge from each relation a session waits for to each relation on which it blocks others.

    Using relations as nodes makes each wait one hop and avoids an edge per waiter and holder on a contended table.
    """
    waiting = contended.filter("waits").select(
        *SESSION_KEY, col("relation").alias("source")
    )
    blocking = contended.filter("blocks").select(
        *SESSION_KEY, col("relation").alias("target")
    )
    return shuffled_join(waiting, blocking, SESSION_KEY)


def root_blockers(locks: DataFrame) -> DataFrame:
    """Return the sessions that block others but are not blocked, with the size and depth of their wait queues.

    Root blockers that hold the same relations share a wait queue, so it is traversed only once.
    """
    contended = _contended_locks(locks).withColumn(
        "relation", col("relation").cast("string")
    )
    relation_set_hashes = [
        bit_xor(xxhash64(lit(seed), "relation")).cast("string") for seed in (1, 2)
    ]
    roots = (
        contended.groupBy(*SESSION_KEY)
        .agg(
            bool_or("waits").alias("waits"),
            concat_ws(":", *relation_set_hashes).alias("origin"),
        )
        .filter(~col("waits"))
        .drop("waits")
    )
    edges = _relation_wait_edges(contended).select(
        *SNAPSHOT_KEY, "source", "target", lit(False).alias("from_origin")
    )
    root_edges = shuffled_join(contended, roots, SESSION_KEY).select(
        *SNAPSHOT_KEY, "origin", "relation", lit(True)
    )
    waiters = contended.filter("waits").select(
        *SESSION_KEY, col("relation").alias("node")
    )
    queue_stats = (
        pairing_join(
            shortest_distances(edges.union(root_edges), SNAPSHOT_KEY),
            waiters,
            [*SNAPSHOT_KEY, "node"],
            shuffled=True,
        )
        .groupBy(*SESSION_KEY, "origin")
        .agg(F.min("distance").alias("depth"))
        .groupBy(*SNAPSHOT_KEY, "origin")
        .agg(
            count_if(col("depth") == 1).alias("direct_waiters"),
            count("*").alias("total_waiters"),
            F.max("depth").alias("max_depth"),
        )
    )
    return shuffled_join(roots, queue_stats, [*SNAPSHOT_KEY, "origin"]).select(
        *SNAPSHOT_KEY,
        col("pid").alias("root_pid"),
        "direct_waiters",
        "total_waiters",
        "max_depth",
    )


def deadlock_groups(locks: DataFrame) -> DataFrame:
    """Return each deadlocked session with the minimum pid and the size of its deadlock group.

    These are the sessions that both wait and block on one relation, or within one strongly connected set of relations.
    """
    edges = _relation_wait_edges(_contended_locks(locks))
    component_key = [*SNAPSHOT_KEY, "source"]
    cycles = find_cyclic_components(edges, SNAPSHOT_KEY)
    for endpoint in ("source", "target"):
        labelled = shuffled_join(
            edges,
            cycles.withColumnRenamed("node", endpoint),
            [*SNAPSHOT_KEY, endpoint],
            "left",
        )
        edges = labelled.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    members = materialize(
        edges.filter(col("source") == col("target"))
        .select(*component_key, "pid")
        .distinct()
    )
    groups = (
        members.groupBy(*component_key)
        .agg(F.min("pid").alias("group_pid"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return shuffled_join(members, groups, component_key).select(
        *SESSION_KEY, "group_pid", "group_size"
    )
