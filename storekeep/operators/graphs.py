"""Join-based reachability and cycle detection across many directed graphs.

Edges are rows of ``source`` and ``target``, and the non-null ``group`` columns identify each graph. No graph is ever
collected or broadcast. Each iteration doubles the distance covered and is written to shared storage, so a chain of a
thousand edges takes about ten iterations.
"""

import struct
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitmap_construct_agg,
    col,
    count,
    count_if,
    expr,
    getbit,
    least,
    lit,
    pmod,
    shiftright,
    split,
    when,
)

from storekeep.operators.ordering import with_row_number
from storekeep.operators.skew import (
    TILE_ROWS,
    pairing_join,
    filter_by_keys,
    shuffled_join,
)
from storekeep.workspace import store_and_sum, write_through

_ORIGINS_PER_BUNDLE = 64
# Size of the bitmaps built by Spark's bitmap_construct_agg.
_BITMAP_BITS = 1 << 15


def shortest_distances(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return ``origin``, ``node`` and the shortest ``distance`` for every other node reachable from an origin.

    Origins are the source nodes of edges where ``from_origin`` is true. Expanding a high-degree node would pair all
    its predecessors with all its successors, so its outgoing edges are excluded until a search reaches it.
    """
    return _search_paths(
        edges.select(*group, "source", "target", "from_origin").distinct(), group
    )


def count_origins(
    edges: DataFrame, start_nodes: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return each reachable ``node``, its ``distance`` from the nearest origin and how many ``origins`` reach it.

    ``start_nodes`` maps each ``origin`` to its nodes at distance 0. Origins are packed into bundles of 64, each a
    single bitmask, so a node gets a row per bundle that reaches it rather than per origin.
    """
    indexed = with_row_number(
        start_nodes.select(*group, "origin").distinct(),
        group,
        ["origin"],
        "place",
        start=0,
    )
    null_node = lit(None).cast(edges.schema["target"].dataType)
    null_bundle = lit(None).cast("bigint")

    def make_vertex(name: str, node: Column, bundle: Column = null_bundle) -> Column:
        return F.struct(node.alias("node"), bundle.alias("bundle")).alias(name)

    origin_edges = shuffled_join(start_nodes, indexed, [*group, "origin"]).select(
        *group,
        make_vertex("source", null_node, expr(f"place div {_ORIGINS_PER_BUNDLE}")),
        make_vertex("target", col("node")),
        lit(True).alias("from_origin"),
        expr(f"shiftleft(1L, int(place % {_ORIGINS_PER_BUNDLE}))").alias("members"),
    )
    inner_edges = edges.select(
        *group,
        *(make_vertex(c, col(c)) for c in ("source", "target")),
        lit(False),
        lit(1),
    )
    grouped_edges = origin_edges.union(inner_edges).groupBy(
        *group, "source", "target", "from_origin"
    )
    return (
        _search_paths(grouped_edges.agg(bit_or("members").alias("members")), group)
        .groupBy(*group, col("node.node").alias("node"))
        .agg(
            (F.min("distance") - 1).alias("distance"),
            F.sum("arrivals").alias("origins"),
        )
    )


def _search_paths(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Find shortest paths from the origins over deduplicated edges.

    If the edges have a ``members`` column, each origin is a bundle and the bitmask marks which members use the edge.
    A bundle and node then get one row per iteration in which new members reach the node, counted in ``arrivals``.
    """
    source, target = col("source"), col("target")
    _, edges, _ = _materialize_step(
        edges.filter(source != target), group, col("from_origin")
    )
    endpoints = edges.select(
        *group, source, lit(True).alias("leaves"), "from_origin"
    ).union(edges.select(*group, target, lit(False), "from_origin"))
    is_out = col("leaves")
    is_graph = source.isNull()
    inner = ~col("from_origin")
    size = when(is_graph, count_if(is_out)).otherwise(
        count_if(inner & is_out) * count_if(inner & ~is_out)
    )
    hot_keys = endpoints.groupingSets(
        [group, [*group, "source"]], *group, "source"
    ).agg(size.alias("crowd"))
    hot_keys, hot_key_count = store_and_sum(
        hot_keys.filter(col("crowd") > TILE_ROWS), lit(1)
    )
    if not hot_key_count:
        # No join key can exceed one tile, so the iterations can skip counting rows per key.
        return _doubling_search(edges, group, shuffled_join)

    deferred_hubs = hot_keys.filter(~is_graph).drop("crowd")
    node_key = [*group, "source"]
    tiled_join = partial(pairing_join, shuffled=True)
    while True:
        paths = _doubling_search(
            write_through(shuffled_join(edges, deferred_hubs, node_key, "left_anti")),
            group,
            tiled_join,
        )
        reached = paths.select(*group, col("node").alias("source"))
        new_hubs, hub_count = store_and_sum(
            filter_by_keys(reached, deferred_hubs).distinct(), lit(1), write_through
        )
        if not hub_count:
            return paths
        deferred_hubs = write_through(
            shuffled_join(deferred_hubs, new_hubs, node_key, "left_anti")
        )


def _doubling_search(
    edges: DataFrame, group: Sequence[str], join: Callable[..., DataFrame]
) -> DataFrame:
    """Find shortest paths from the origins by path doubling.

    Once the origins' paths are known up to length ``reach``, jumps of exactly that length extend them twice as far,
    so only those jumps are kept for other nodes. A graph has converged when no path from an origin has length
    ``reach``. Each path is read from the iteration that found it. Of the ``members`` that reach a node, ``early``
    marks those at a distance below ``reach``, and ``known`` marks those found in an earlier iteration.
    """
    from_origin = col("from_origin")
    distance = col("distance")
    reach = col("reach")
    on_frontier = distance == reach
    is_new = 2 * distance > reach
    mask_aggs = []
    count_cols = []
    carried = {}
    resets = {}
    if "members" in edges.columns:
        members = col("members")
        known = col("known")
        empty_mask = lit(0).cast("bigint")
        edges = edges.withColumns({"early": empty_mask, "known": empty_mask})
        on_frontier = members != col("early")
        is_new = members != known
        mask_aggs = [bit_or(name).alias(name) for name in ("members", "early", "known")]
        count_cols = [bit_count(members.bitwiseXOR(known)).alias("arrivals")]
        carried = {"early": members, "known": members}
        resets = {"known": empty_mask}
    # Keep reach as a column rather than a literal so every iteration reuses the same generated code.
    paths = edges.withColumns({"distance": lit(1), "reach": lit(1)})
    results, has_active = [paths], True
    is_start = from_origin | on_frontier
    is_active = from_origin & on_frontier
    path_key = [*group, "source", "target", from_origin, (2 * reach).alias("reach")]
    jump_updates = {"distance": distance + reach, **resets}
    aggs = [F.min(distance).alias("distance"), *mask_aggs]
    while has_active:
        starts = paths.filter(is_start).withColumnRenamed("target", "via")
        jumps = paths.filter(on_frontier).select(
            *group, col("source").alias("via"), "target"
        )
        extended = (
            join(starts, jumps, [*group, "via"])
            .filter("source <> target")
            .drop("via")
            .withColumns(jump_updates)
        )
        shortest = (
            paths.filter(from_origin)
            .withColumns(carried)
            .unionByName(extended)
            .groupBy(*path_key)
            .agg(*aggs)
        )
        stored, paths, has_active = _materialize_step(
            shortest, [*group, "reach"], is_active
        )
        results.append(stored)
    found = reduce(DataFrame.unionByName, results).filter(from_origin & is_new)
    return found.select(
        *group,
        col("source").alias("origin"),
        col("target").alias("node"),
        distance,
        *count_cols,
    )


def _materialize_step(
    rows: DataFrame, key: Sequence[str], is_active: Column
) -> tuple[DataFrame, DataFrame, bool]:
    """Materialize ``rows`` and return all rows, the rows for the next iteration, and whether any row is active.

    All rows of a key are retained if any of them is active. The write tasks hash active keys into a bitmap, which
    then filters the rows without a join. Hash collisions let inactive keys through, so an exact semi join is also
    applied if more than half the bits are set.
    """
    bit = pmod(F.hash(*key), lit(_BITMAP_BITS))
    observation = Observation()
    stored = write_through(
        rows.observe(
            observation, bitmap_construct_agg(when(is_active, bit)).alias("bitmap")
        )
    )
    bitmap = observation.get["bitmap"] or bytes(_BITMAP_BITS // 8)
    words = split(
        lit(",".join(str(word) for (word,) in struct.iter_unpack("<q", bitmap))), ","
    )
    active_rows = stored.filter(
        getbit(words.cast("array<bigint>")[shiftright(bit, 6)], bit % 64) == 1
    )
    bits_set = int.from_bytes(bitmap).bit_count()
    if 2 * bits_set > _BITMAP_BITS:
        active_rows = shuffled_join(
            active_rows,
            stored.filter(is_active).select(*key).distinct(),
            key,
            "left_semi",
        )
    return stored, active_rows, bits_set > 0


def find_cyclic_components(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each ``node`` on a multi-node cycle and its strongly connected ``component``, identified by minimum node.

    Nodes with no incoming or no outgoing edges are trimmed first. The rest are labelled with their minimum ancestor
    and minimum descendant. If the labels match, they identify the node's component. Members of a component share both
    labels, so edges between differently labelled nodes are dropped and the rest is relabelled until no edges remain.
    """
    edges = write_through(
        edges.select(*group, "source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    trimmed = shuffled_join(
        edges,
        _distinct_nodes(edges, group, "target", "source"),
        [*group, "source"],
        "left_semi",
    )
    edges = write_through(
        shuffled_join(
            trimmed,
            _distinct_nodes(edges, group, "source", "target"),
            [*group, "target"],
        )
    )
    edges = edges.select(*group, "source", "target")
    backward = col("backward")
    is_resolved = col("ancestor") == col("descendant")
    components = []
    while not components or not edges.isEmpty():
        bidirectional_edges = edges.withColumn("backward", lit(False)).union(
            edges.select(*group, "target", "source", lit(True))
        )
        labels = (
            _propagate_min_labels(bidirectional_edges, [*group, "backward"])
            .filter(col("above").isNotNull())
            .groupBy(*group, "node")
            .agg(
                F.min(when(~backward, col("label"))),
                F.min(when(backward, col("label"))),
            )
        )
        labelled = shuffled_join(
            edges,
            labels.toDF(*group, "source", "ancestor", "descendant"),
            [*group, "source"],
        )
        join_key = [*group, "target", "ancestor", "descendant"]
        same_label_edges = write_through(
            shuffled_join(labelled, labels.toDF(*join_key), join_key)
        )
        components.append(
            same_label_edges.filter(is_resolved).select(*group, "source", "ancestor")
        )
        edges = same_label_edges.filter(~is_resolved).select(*group, "source", "target")
    return (
        reduce(DataFrame.union, components).distinct().toDF(*group, "node", "component")
    )


def _distinct_nodes(
    edges: DataFrame, group: Sequence[str], end: str, name: str
) -> DataFrame:
    return edges.select(*group, col(end).alias(name)).distinct()


def _propagate_min_labels(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``label``: the minimum node that reaches it, including itself.

    Labels propagate along edges, with pointer jumping to speed up chains. For a node with one parent, ``above`` points
    to an ancestor twice as far up on each iteration. A node with several parents points to itself. A pointer that
    passes the start of its chain becomes null, which proves that the node is not on a cycle.
    """
    node_key, label = [*group, "node"], col("label")
    parents = edges.select(
        *group, col("target").alias("node"), col("source").alias("parent")
    ).unionByName(
        edges.select(*group, col("source").alias("node")), allowMissingColumns=True
    )
    pointer = when(F.min("parent") < F.max("parent"), col("node")).otherwise(
        F.min("parent")
    )
    initial_aggs = (
        least("node", F.min("parent")).alias("label"),
        pointer.alias("above"),
        lit(True).alias("moved"),
    )
    labels, changes = store_and_sum(
        parents.groupBy(*node_key).agg(*initial_aggs), col("moved"), write_through
    )
    while changes:
        deltas = labels.filter("moved").select(
            *group, col("node").alias("source"), label.alias("offer")
        )
        messages = (
            shuffled_join(edges, deltas, [*group, "source"])
            .drop("source")
            .withColumnRenamed("target", "node")
        )
        ancestor_labels = labels.select(*node_key, "label", "above").toDF(
            *group, "above", "offer", "next_above"
        )
        jumped = shuffled_join(labels, ancestor_labels, [*group, "above"], "left")
        candidates = jumped.unionByName(messages, allowMissingColumns=True)
        changed = (F.min("offer") < F.min(label)) | (
            count("next_above") < count("above")
        )
        updated = candidates.groupBy(*node_key).agg(
            least(F.min(label), F.min("offer")), F.min("next_above"), changed
        )
        labels, changes = store_and_sum(
            updated.toDF(*node_key, "label", "above", "moved"),
            col("moved"),
            write_through,
        )
    return labels.drop("moved")
