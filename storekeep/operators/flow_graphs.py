"""Topological ordering of the jobs in a flow."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from storekeep.operators.ordering import latest_by
from storekeep.operators.projects import parse_graph_nodes
from storekeep.operators.replies import REPLY_ORDER, usable_replies
from storekeep.operators.runs import FLOW_KEY
from storekeep.operators.skew import balanced_join
from storekeep.workspace import store_and_sum, write_through

_JOB_KEY = ["flow", "target"]
_PARENT_KEY = ["flow", "source"]

# Jobs do not inherit from a parent with more pending dependencies than this, so high fan-in cannot explode the join.
_MAX_INHERITED_DEPENDENCIES = 8
# Cap path lengths to avoid overflow: on a cycle they keep doubling while other jobs are being resolved.
_MAX_PATH_LENGTH = 2**30 - 1


def job_stages(replies: DataFrame) -> DataFrame:
    """Return the stage and number of missing parents for each job in each flow's latest graph.

    A job without parents is at stage 1; any other is one stage after its highest-stage parent. A job on or
    downstream of a cycle can never run and has a null stage.
    """
    graphs = (
        usable_replies(replies, "graph")
        .filter(col("project_name").isNotNull() & col("flow_id").isNotNull())
        .select(*FLOW_KEY, *REPLY_ORDER, parse_graph_nodes(col("body")).alias("nodes"))
    )
    # Wrap the flow key in a struct so that joins match even when one of its fields is null.
    nodes = latest_by(graphs, FLOW_KEY, REPLY_ORDER).select(
        struct(*FLOW_KEY).alias("flow"), inline("nodes")
    )
    edges = (
        nodes.dropna(subset="id")
        .select("flow", explode_outer("in"), "id")
        .toDF(*_PARENT_KEY, "target")
    )
    edges = write_through(edges)
    existing_jobs = (
        edges.select(*_JOB_KEY)
        .distinct()
        .toDF(*_PARENT_KEY)
        .withColumn("length", lit(1))
    )
    edges_by_job = (
        balanced_join(edges, existing_jobs, _PARENT_KEY, "left")
        .repartition(*_JOB_KEY)
        .distinct()
        .groupBy(*_JOB_KEY)
    )
    missing_count = (count("source") - count("length")).cast("int")
    stages = _resolve_stages(
        edges_by_job.agg(
            missing_count.alias("missing_parents"),
            lit(1).alias("stage"),
            _collect_dependencies(),
        )
    )
    return stages.select(
        "flow.*", col("target").alias("job_id"), "stage", "missing_parents"
    )


def _resolve_stages(jobs: DataFrame) -> DataFrame:
    """Resolve job stages by pointer jumping over the pending dependencies in ``waits``.

    A job's final stage is at least its current ``stage``, and at least each dependency's stage plus ``length``.
    Each iteration updates a job's stage from its dependencies and replaces them with their own dependencies, doubling
    the distance covered. A job with none pending is resolved and leaves the loop. Every iteration resolves at least
    one job while runnable jobs remain, so those left after an iteration without progress are on or downstream of a cycle.
    """
    is_resolved = size("waits") == 0
    resolved_dfs = []
    while True:
        jobs, resolved_count = store_and_sum(jobs, is_resolved, write_through)
        pending_jobs = jobs.filter(~is_resolved)
        if not resolved_count:
            return reduce(
                DataFrame.unionByName,
                resolved_dfs,
                pending_jobs.withColumn("stage", lit(None).cast("int")),
            )
        upstream_jobs = reduce(
            DataFrame.unionByName,
            resolved_dfs,
            jobs.filter(size("waits") <= _MAX_INHERITED_DEPENDENCIES),
        )
        resolved_dfs.append(jobs.filter(is_resolved))
        jobs = _propagate_stages(
            pending_jobs,
            upstream_jobs.select(*_JOB_KEY, "stage", "waits").toDF(
                *_PARENT_KEY, "reached", "onward"
            ),
        )


def _propagate_stages(pending_jobs: DataFrame, upstream_jobs: DataFrame) -> DataFrame:
    group_keys = [*_JOB_KEY, "missing_parents"]
    path_length = least("length", lit(_MAX_PATH_LENGTH))
    inherited_deps = transform(
        "onward", lambda dep: dep.withField("length", dep["length"] + path_length)
    )
    return (
        balanced_join(
            pending_jobs.select(*group_keys, "stage", inline("waits")),
            upstream_jobs,
            _PARENT_KEY,
            "left",
        )
        .select(
            *group_keys,
            least(
                greatest("stage", col("reached") + path_length), lit(_MAX_PATH_LENGTH)
            ).alias("stage"),
            inline_outer(coalesce(inherited_deps, array(struct("source", "length")))),
        )
        .repartition(*_JOB_KEY)
        .groupBy(*group_keys, "source")
        .agg(
            F.max("stage").alias("stage"),
            F.max(when(col("length").isNotNull(), path_length)).alias("length"),
        )
        .groupBy(*group_keys)
        .agg(F.max("stage").alias("stage"), _collect_dependencies())
    )


def _collect_dependencies() -> Column:
    """Collect a job's dependencies into an array. Its size is bounded because the whole graph fits in one reply."""
    return collect_list(
        when(col("length").isNotNull(), struct("source", "length"))
    ).alias("waits")
