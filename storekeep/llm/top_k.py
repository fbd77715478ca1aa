"""Exact maximum inner product search (MIPS) using one ball tree per shard.

Vectors are hash-partitioned on the whole row into shards of bounded size, so duplicate vectors are distributed like any
others. The trees are stored in the shared folder, one row per node. Queries search the shards in rounds that grow
eightfold. After each round the results are merged and materialized, and each query's current ``k``-th score becomes
its pruning threshold for the next round. Each task holds one tree and one block of queries; nothing is broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from storekeep.llm.ball_tree import (
    NO_ID,
    NO_SCORE,
    BallTreeNode,
    BallTreeSearch,
    build_ball_tree,
)
from storekeep.llm.batches import ddl_to_arrow_schema, concat_ranges
from storekeep.operators.ordering import top_n
from storekeep.workspace import create_small_df, store_and_sum, write_through

SCALE = 256
TILE_COMPONENTS = 1 << 21
LEAF_ROWS = 128

_WAVE_GROWTH = 8
_QUERY_KEY = ["query_id", "query_hash"]
_MATCHES_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
_BALL_TREE_SCHEMA = """
    shard int, node bigint, centre array<double>, radius double, least_id bigint, ids array<bigint>,
    points array<bigint>"""


def quantize(embedding: Column, scale: int = SCALE) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null, NaN or infinite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda value: F.abs(value) < float("inf"))
    return when(all_finite, transform(components, lambda value: floor(value * scale)))


@dataclass(frozen=True)
class BallTreeIndex:
    """A materialized, sharded ball tree index over rows of ``vec_id`` and an integer ``vector``.

    Rows with a null id, vector or component are excluded, both as candidates and as queries. Vectors may differ in
    length; shorter ones are zero-padded. Other columns are ignored.
    """

    balls: DataFrame
    shards: int
    width: int
    tile_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        tile_components: int = TILE_COMPONENTS,
        leaf_rows: int = LEAF_ROWS,
    ) -> "BallTreeIndex":
        """Build the index. Each shard, and later each query block, holds about ``tile_components`` components."""
        valid_vectors = _filter_valid_vectors(vectors)
        schema = ddl_to_arrow_schema(_BALL_TREE_SCHEMA)
        num_vectors, width = valid_vectors.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        tile_rows = max(1, tile_components // width)
        num_shards = max(
            -(-num_vectors // tile_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )

        def build_tree(shard: pa.Table) -> pa.Table:
            nodes = build_ball_tree(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["vector"], width),
                leaf_rows,
            )
            columns = list(zip(*nodes, strict=True))
            return pa.table(
                [pa.repeat(shard["shard"][0], len(columns[0])), *columns], schema=schema
            )

        sharded = valid_vectors.withColumn(
            "shard", pmod(F.hash("*"), lit(num_shards))
        ).repartitionById(num_shards, "shard")
        return cls(
            write_through(
                sharded.groupBy("shard").applyInArrow(build_tree, _BALL_TREE_SCHEMA)
            ),
            num_shards,
            width,
            tile_rows,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Queries have the same columns as the indexed rows and never match a row with their own id. Ties go to the
        smaller id. Duplicate indexed rows are ranked separately. Identical queries are deduplicated, while different
        queries sharing an id are searched separately. Scores are clamped to the 64-bit range.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        distinct_queries = (
            _filter_valid_vectors(queries)
            .distinct()
            .select("vec_id", xxhash64("vector"), "vector")
            .toDF(*_QUERY_KEY, "vector")
        )
        stored_queries, num_queries = store_and_sum(
            distinct_queries, lit(1), write_through
        )
        top_k = create_small_df(
            queries.sparkSession, [], f"{_MATCHES_SCHEMA}, rank int"
        )
        shards_searched = 0
        while num_queries and shards_searched < self.shards:
            shard_offsets = range(
                shards_searched,
                min(self.shards, max(1, shards_searched * _WAVE_GROWTH)),
            )
            thresholds = top_k.filter(col("rank") == k).drop("rank")
            matches = self._search_wave(
                stored_queries.join(thresholds.hint("merge"), _QUERY_KEY, "left"),
                num_queries,
                shard_offsets,
                k,
            )
            merged = top_n(
                matches.unionByName(top_k.drop("rank")),
                _QUERY_KEY,
                [desc("score"), asc("vec_id")],
                k,
                "rank",
            )
            top_k = write_through(merged)
            shards_searched = shard_offsets.stop
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _search_wave(
        self, queries: DataFrame, num_queries: int, shard_offsets: range, k: int
    ) -> DataFrame:
        """Run one search round. Each query starts from a hashed shard, so even small rounds use all shards."""
        width = self.width
        num_blocks = -(
            -num_queries * len(shard_offsets) // (self.shards * self.tile_rows)
        )

        def search_tile(tree: pa.Table, block: pa.Table) -> pa.Table:
            if not len(tree) or not len(block):
                return block.select([*_QUERY_KEY, "vec_id", "score"]).slice(0, 0)
            nodes = map(
                BallTreeNode, *(tree[name].to_numpy() for name in BallTreeNode._fields)
            )
            thresholds = (
                block["score"].fill_null(NO_SCORE).to_numpy(),
                block["vec_id"].fill_null(NO_ID).to_numpy(),
            )
            search = BallTreeSearch(
                block["query_id"].to_numpy(),
                _to_matrix(block["vector"], width),
                k,
                *thresholds,
            )
            query_indices, ids, scores = search.run({node.node: node for node in nodes})
            return (
                block.select(_QUERY_KEY)
                .take(query_indices)
                .append_column("vec_id", [ids])
                .append_column("score", [scores])
            )

        def group_by_tile(df: DataFrame, shard: Column, block: Column):
            tiled = df.withColumn("tile", (shard * num_blocks + block).cast("int"))
            return tiled.repartitionById(self.shards * num_blocks, "tile").groupBy(
                "tile"
            )

        replicated_trees = self.balls.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        replicated_queries = queries.withColumn(
            "step",
            explode(sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1))),
        )
        target_shard = pmod(
            F.hash(*_QUERY_KEY).cast("bigint") + col("step"), lit(self.shards)
        )
        return (
            group_by_tile(replicated_trees, col("shard"), col("block"))
            .cogroup(
                group_by_tile(
                    replicated_queries,
                    target_shard,
                    pmod(xxhash64(*_QUERY_KEY), lit(num_blocks)),
                )
            )
            .applyInArrow(search_tile, _MATCHES_SCHEMA)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    values = pc.list_flatten(vectors).to_numpy()
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(np.cumsum(lengths) - lengths, clipped_lengths)
    ]
    return matrix
