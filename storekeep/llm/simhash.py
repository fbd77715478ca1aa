"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search with vantage-point trees."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from storekeep.llm.batches import unique_column_name, text_bytes, with_computed_columns
from storekeep.llm.blocks import hash_sample
from storekeep.llm.components import connected_components
from storekeep.llm.vantage_tree import ShardTree, close_pairs
from storekeep.operators.skew import balanced_join, broadcast_if_small
from storekeep.workspace import write_through

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_FINGERPRINTS = 1_000_000

_SEED = 42
_SAMPLES_PER_SHARD = 64
_SHINGLE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is treated as
    a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return unique ``source``, ``target`` pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    The tree's upper levels are fitted to a sample of 64 fingerprints per shard. The sample affects only shard
    balance. Each fingerprint is then routed to its own shard and replicated to any shard whose boundary it is near.
    Each shard is searched in a separate task.
    """
    points = write_through(
        fingerprints.select("fingerprint").distinct().hint("rebalance")
    )
    num_points = points.count()
    num_shards = max(
        points.sparkSession.sparkContext.defaultParallelism,
        -(-num_points // shard_size),
    )
    sample = sorted(
        hash_sample(points, num_shards * _SAMPLES_PER_SHARD, num_points).collect()
    )
    tree = ShardTree.fit(
        np.array(sample, np.int64).ravel().view(np.uint64),
        max_distance,
        _SAMPLES_PER_SHARD,
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for assignments in tree.route(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.record_batch(
                    [column.view(np.int64) for column in assignments],
                    names=["shard", "point", "guest"],
                )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        shard_points, replica_flags = (
            shard[name].to_numpy().view(np.uint64) for name in ("point", "guest")
        )
        for endpoints in close_pairs(shard_points, replica_flags, max_distance):
            yield pa.record_batch(
                list(np.sort(np.stack(endpoints).view(np.int64), axis=0)),
                names=["source", "target"],
            )

    routed_df = points.mapInArrow(
        route_to_shards, "shard bigint, point bigint, guest bigint"
    )
    partitioned_df = routed_df.repartition(int((tree.inner_child == 0).sum()), "shard")
    return partitioned_df.groupBy("shard").applyInArrow(
        search_shard, "source bigint, target bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Groups are the connected components of near fingerprints, each identified by its smallest document id. Exact
    duplicates share a fingerprint, so they count as a single point in the search. Null texts and texts with no words
    have fingerprint zero, which is matched like any other. ``is_first`` marks the first row of a component, ordered
    by ``doc_id`` (nulls last) and then by ``text_hash``.
    """
    fingerprints = write_through(
        with_computed_columns(
            documents.select(
                "doc_id",
                xxhash64("text").alias("text_hash"),
                text_bytes().alias("fingerprint"),
            ),
            [col("fingerprint")],
            "fingerprint bigint",
            lambda texts: [
                [compute_simhash(text, shingle_words) for text in texts.to_pylist()]
            ],
        )
    )
    labels = connected_components(
        find_near_fingerprint_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labeled_df = balanced_join(
        fingerprints, labels, ["fingerprint"], "left"
    ).withColumn("label", coalesce("label", "fingerprint"))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    representatives = labeled_df.groupBy("label").agg(F.min(sort_key).alias("first"))
    return balanced_join(labeled_df, representatives, ["label"]).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` component, even if its first row has exact duplicates.

    Only the keys of the rows to drop are joined to the documents, so no text is shuffled if they can be broadcast.
    """
    key_col = unique_column_name(documents, "row_key")
    row_number_col = unique_column_name(documents, "copy_number")
    duplicate_keys = write_through(
        near_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy(struct("doc_id", "text_hash").alias(key_col), "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    keyed_df = documents.withColumn(
        key_col, struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    unique_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    ).drop(key_col)
    if (tied_keys := duplicate_keys.filter("is_first").select(key_col)).isEmpty():
        return unique_df
    tiebreak_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(documents.colRegex("`(?!text$).*`")))
    )
    numbered_df = keyed_df.join(broadcast_if_small(tied_keys), key_col).withColumn(
        row_number_col, row_number().over(tiebreak_window)
    )
    return unique_df.union(
        numbered_df.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
    )
