"""Table lineage from the manually maintained data dictionary, and impact analysis for load problems."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from storekeep.functions.cells import split_names
from storekeep.functions.numbers import integer_divide
from storekeep.functions.statuses import SUCCEEDED
from storekeep.functions.text import is_non_empty
from storekeep.functions.times import DAY_MS, MINUTE_MS, to_epoch_ms
from storekeep.operators.catalog import SERVING, TABLE_KEY
from storekeep.operators.dictionary import MANUAL_BOOK, book_entries, table_loaders
from storekeep.operators.graphs import count_origins, shortest_distances
from storekeep.operators.runs import PROJECT_KEY
from storekeep.operators.skew import balanced_join, pairing_join
from storekeep.workspace import materialize


def _lineage_edges(entries: DataFrame) -> DataFrame:
    """Build an edge from each name in an entry's ``source_table`` cell to the entry's own table."""
    return entries.select(
        "site_id",
        explode(split_names(col("source_table"))).alias("source"),
        col("table_name").alias("target"),
    ).filter(col("source") != col("target"))


def upstream_tables(dictionary_rows: DataFrame) -> DataFrame:
    """Return each table's direct and transitive upstream tables, with the shortest distance to each.

    ``is_origin`` marks upstream tables that have no sources of their own.
    """
    edges = materialize(
        _lineage_edges(book_entries(dictionary_rows, MANUAL_BOOK, "source_table"))
    )
    paths = shortest_distances(edges.withColumn("from_origin", lit(True)), ["site_id"])
    targets = edges.select(
        "site_id", col("target").alias("origin"), lit(True).alias("is_fed")
    ).distinct()
    return balanced_join(paths, targets, ["site_id", "origin"], "left").select(
        "site_id",
        col("node").alias("table_name"),
        col("origin").alias("upstream_table"),
        "distance",
        col("is_fed").isNull().alias("is_origin"),
    )


def find_stale_tables(
    dictionary_rows: DataFrame, failed_projects: DataFrame
) -> DataFrame:
    """Return the tables loaded by failed projects, at distance 0, and all their downstream tables.

    ``causes`` counts the failed projects that affect a table, and ``principal`` is the table's owner.
    """
    entries = materialize(table_loaders(dictionary_rows, "source_table", "principal"))
    failed_loads = balanced_join(entries, failed_projects, PROJECT_KEY).select(
        "site_id", col("project_name").alias("origin"), col("table_name").alias("node")
    )
    return (
        count_origins(_lineage_edges(entries), materialize(failed_loads), ["site_id"])
        .withColumnsRenamed({"node": "table_name", "origins": "causes"})
        .join(entries.select(*TABLE_KEY, "principal"), list(TABLE_KEY))
    )


def find_runs_overlapping_lock_waits(
    runs: DataFrame,
    dictionary_rows: DataFrame,
    tables: DataFrame,
    locks: DataFrame,
    bucket_ms: int = 30 * MINUTE_MS,
) -> DataFrame:
    """Return runs that overlap a lock wait on a serving table loaded by their project, one row per run and table.

    The range join is rewritten as an equi-join: a run is joined only to its project's waits in the time buckets it spans.
    """
    loaded_tables = (
        table_loaders(dictionary_rows)
        .dropna()
        .join(SERVING.tables(tables), list(TABLE_KEY))
    )
    waits = materialize(
        locks.filter(~col("granted"))
        .select("site_id", col("relation").alias("table_id"), "sampled_at")
        .distinct()
        .join(loaded_tables, ["site_id", "table_id"])
        .select(
            *PROJECT_KEY,
            "table_name",
            "sampled_at",
            to_epoch_ms(col("sampled_at")).alias("wait_ms")
        )
    )
    # Clip each run to the time span of its project's waits, so bad timestamps cannot explode into too many buckets.
    wait_spans = waits.groupBy(*PROJECT_KEY).agg(
        F.min("wait_ms").alias("first_ms"), F.max("wait_ms").alias("last_ms")
    )
    start = col("start_time")
    end = col("end_time")
    low = greatest(start, "first_ms")
    high = least(end - 1, "last_ms")
    finished_runs = runs.filter((start >= 0) & (end > start)).select(
        "exec_id", *PROJECT_KEY, "start_time", "end_time"
    )
    bucketed = materialize(
        balanced_join(finished_runs, wait_spans, PROJECT_KEY)
        .filter(low <= high)
        .withColumn(
            "bucket",
            explode(
                sequence(
                    integer_divide(low, bucket_ms), integer_divide(high, bucket_ms)
                )
            ),
        )
    )
    return (
        pairing_join(
            bucketed,
            waits.withColumn("bucket", integer_divide(col("wait_ms"), bucket_ms)),
            [*PROJECT_KEY, "bucket"],
        )
        .filter((col("wait_ms") >= start) & (col("wait_ms") < end))
        .groupBy("exec_id", "table_name", *PROJECT_KEY)
        .agg(
            count("*").alias("waits"),
            F.min("sampled_at").alias("first_wait"),
            F.max("sampled_at").alias("last_wait"),
        )
    )


def upstream_projects(dictionary_rows: DataFrame) -> DataFrame:
    """Pair each project with every ``upstream_project``: another project that loads a direct source of its tables."""
    loaders = table_loaders(dictionary_rows, "source_table").filter(
        is_non_empty("project_name")
    )
    sources = loaders.select(
        *PROJECT_KEY, explode(split_names(col("source_table"))).alias("table_name")
    )
    return (
        balanced_join(
            sources,
            loaders.select(*TABLE_KEY, col("project_name").alias("upstream_project")),
            TABLE_KEY,
        )
        .filter(col("project_name") != col("upstream_project"))
        .select(*PROJECT_KEY, "upstream_project")
        .distinct()
    )


def find_runs_with_stale_input(
    runs: DataFrame, dictionary_rows: DataFrame
) -> DataFrame:
    """Pair each successful run with every upstream project that had not yet succeeded that UTC day when it started.

    ``last_ready`` and ``next_ready`` are the end times of that project's nearest successes before and after the start.
    For these runs, both can be derived from each day's first and last success, which avoids sorting a project's runs.
    """
    start = col("start_time")
    end = col("end_time")
    upstream_key = ["site_id", "upstream_project"]
    successful_runs = runs.filter(
        (col("status") == SUCCEEDED) & (start >= 0) & (end >= 0)
    )
    starts = successful_runs.select(
        "exec_id",
        *PROJECT_KEY,
        "start_time",
        integer_divide(start, DAY_MS).alias("day")
    )
    deps = materialize(upstream_projects(dictionary_rows))
    lookup_days = balanced_join(
        starts.select(*PROJECT_KEY, "day").distinct(), deps, PROJECT_KEY
    ).select(*upstream_key, "day")
    ends = successful_runs.select(*PROJECT_KEY, integer_divide(end, DAY_MS), end).toDF(
        *upstream_key, "day", "ready"
    )
    window = Window.partitionBy(*upstream_key)
    readiness = (
        ends.unionByName(lookup_days, allowMissingColumns=True)
        .groupBy(*upstream_key, "day")
        .agg(F.min("ready").alias("first"), F.max("ready").alias("last"))
        .withColumn(
            "last_ready",
            F.max("last").over(
                window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("next_ready", F.min("first").over(window.orderBy(desc("day"))))
    )
    return (
        balanced_join(
            balanced_join(starts, deps, PROJECT_KEY), readiness, [*upstream_key, "day"]
        )
        .filter(col("next_ready").isNull() | (col("next_ready") > start))
        .select(
            "exec_id",
            "upstream_project",
            *PROJECT_KEY,
            "start_time",
            "last_ready",
            "next_ready"
        )
    )
