"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from hashlib import sha256
from pathlib import Path

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    grouping,
    lit,
    struct,
    when,
)

from storekeep.llm.batches import text_or_empty, with_computed_columns
from storekeep.llm.blocks import assign_range_blocks
from storekeep.llm.tokenizing import CHUNK_BYTES, TextEncoder
from storekeep.operators.hash_tree import KeyRanges
from storekeep.sources.versioned import VersionedTable
from storekeep.workspace import store_and_sum, write_through

CHANGE_TYPES = ("insert", "revise", "delete")
GROUP_KEY = ["source", "lang", "tokenizer"]

_PAGE_ROWS = 256
_MAX_RANGES = 256
_ENTRIES_SCHEMA = """
    doc_id bigint, source string, lang string, tokenizer string, documents bigint, tokens bigint, is_total boolean"""


def tokenizer_version(tokenizer_file: str | Path) -> str:
    """Return the tokenizer's name and content hash, so that editing the file produces a new version."""
    return f"{Path(tokenizer_file).stem}@{sha256(Path(tokenizer_file).read_bytes()).hexdigest()[:8]}"


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and the ``tokenizer`` version. A null text has zero tokens."""
    encoder = TextEncoder(documents.sparkSession, tokenizer_file)
    texts = documents.withColumn("n_tokens", text_or_empty()).drop("text")
    token_counts = with_computed_columns(
        texts,
        [col("n_tokens")],
        "n_tokens bigint",
        lambda batch: [pc.list_value_length(encoder(batch))],
        CHUNK_BYTES,
    )
    return token_counts.withColumn("tokenizer", lit(tokenizer_version(tokenizer_file)))


class _Journal(VersionedTable):
    """Stores each batch's entries sorted by id, in small pages so that Parquet's page index supports point lookups."""

    def last_batch(self) -> DataFrame:
        paths = self._paths(self.version())
        return (
            self.spark.read.schema(_ENTRIES_SCHEMA).parquet(paths[-1])
            if paths
            else self.read()
        )

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


class TokenLedger:
    """A journal of signed per-document deltas and their running totals, stored in a folder.

    Each batch retracts the existing entries for its documents and records their new values. These deltas are added to
    the previous totals, so other documents are not recounted and only journal pages covering the batch's ids are read.
    The entries, totals and batch id are committed atomically. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = _Journal(spark, folder, _ENTRIES_SCHEMA)

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` per ``source``, ``lang`` and ``tokenizer``, including null keys."""
        return (
            self._table.last_batch()
            .filter("is_total")
            .select(*GROUP_KEY, "documents", "tokens")
        )

    def rollup(self) -> DataFrame:
        """Return totals per tokenizer version at each ``level``: ``source_lang``, ``source``, ``lang`` and ``all``."""
        level = get(
            lit(["source_lang", "source", "lang", "all"]),
            2 * grouping("source") + grouping("lang"),
        )
        grouping_sets = [
            GROUP_KEY,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_KEY)
            .agg(level.alias("level"), *_sum_counts())
        )

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit a batch idempotently. Return ``True`` if it is new, or ``False`` if it was already committed.

        Batch ids must be consecutive from 0, as in ``foreachBatch``; a batch that skips ahead is rejected.
        Each row has ``change`` (insert, revise or delete), ``doc_id``, ``tokenizer``, ``source``, ``lang`` and
        ``n_tokens`` (null counts as zero). A null ``change`` defaults to insert, and any other value is rejected.

        Inserts and revisions are both upserts, and deleting an unknown document is a no-op. Rows with the same
        document and tokenizer are deduplicated by precedence (delete, then revise, then insert), and then by highest
        token count. Rows with a null id are all counted and can never be revised or deleted.
        """
        last_batch_id = self._table.version().batch_id
        next_batch_id = 0 if last_batch_id is None else last_batch_id + 1
        if batch_id < next_batch_id:
            return False
        if batch_id > next_batch_id:
            raise ValueError(f"batch {batch_id} came before batch {next_batch_id}")

        latest, invalid_count = store_and_sum(
            _latest(changes), col("precedence") == 0, write_through
        )
        if invalid_count:
            raise ValueError(f"a change must be one of {', '.join(CHANGE_TYPES)}")
        existing_entries = (
            self._entries_near(latest) if next_batch_id else self._table.read()
        )
        join_key = when(col("doc_id").isNotNull(), struct("doc_id", "tokenizer")).alias(
            "key"
        )
        retractions = (
            existing_entries.withColumn("key", join_key)
            .join(latest.select(join_key), "key", "left_semi")
            .select(
                "doc_id",
                *GROUP_KEY,
                (-col("documents")).alias("documents"),
                (-col("tokens")).alias("tokens"),
            )
        )
        deltas = write_through(
            _aggregate_net_counts(
                latest.drop("precedence").unionByName(retractions),
                ["doc_id", *GROUP_KEY],
            )
        )
        totals = _aggregate_net_counts(
            self.totals().unionByName(deltas.drop("doc_id")), GROUP_KEY
        ).withColumn("is_total", lit(True))
        journal_rows = deltas.withColumn("is_total", lit(False)).unionByName(
            totals, allowMissingColumns=True
        )
        self._table.append(journal_rows, batch_id)
        return True

    def compact(self) -> None:
        """Rewrite the journal without the entries that cancel out. Totals and batch ids are unchanged."""
        entries = _aggregate_net_counts(
            self._table.read().filter("NOT is_total"),
            ["doc_id", *GROUP_KEY, "is_total"],
        )
        self._table.publish(
            entries.unionByName(self._table.last_batch().filter("is_total"))
        )

    def _entries_near(self, batch: DataFrame) -> DataFrame:
        """Read journal entries, pushing down a bounded number of range predicates that cover the batch's ids."""
        ids, _ = assign_range_blocks(
            batch.dropna(subset="doc_id").select(struct("doc_id").alias("id")),
            "id",
            _MAX_RANGES,
        )
        ranges = []
        for _, low, high in sorted(
            ids.groupBy("block").agg(F.min("id.doc_id"), F.max("id.doc_id")).collect()
        ):
            # Merge with the previous range if the gap is narrower than this range; it is not worth another predicate.
            ranges.append(
                (
                    (
                        ranges.pop()[0]
                        if ranges and low - ranges[-1][1] <= high - low + 1
                        else low
                    ),
                    high,
                )
            )
        return self._table.read().filter(
            KeyRanges(tuple(ranges), with_null=False).sql("doc_id")
        )


def _latest(changes: DataFrame) -> DataFrame:
    """Deduplicate changes to the final counts per document and tokenizer. Rows with a null id are summed instead."""
    change = coalesce("change", lit("insert"))
    is_upsert = (change != "delete").cast("bigint")
    normalized = changes.select(
        col("doc_id").cast("bigint"),
        *(col(name).cast("string") for name in GROUP_KEY),
        array_position(lit(list(CHANGE_TYPES)), change).alias("precedence"),
        is_upsert.alias("documents"),
        (is_upsert * coalesce("n_tokens", lit(0))).cast("bigint").alias("tokens"),
    )
    is_null_id = col("doc_id").isNull()
    top_change = F.max(struct("precedence", "tokens", "documents", "source", "lang"))
    counts = [
        when(is_null_id, F.sum(name)).otherwise(top_change[name]).alias(name)
        for name in ("documents", "tokens")
    ]
    return (
        normalized.groupBy(
            "doc_id",
            "tokenizer",
            when(is_null_id, struct("source", "lang", "precedence")).alias("apart"),
        )
        .agg(
            *(
                top_change[name].alias(name)
                for name in ("source", "lang", "precedence")
            ),
            *counts,
        )
        .drop("apart")
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("documents", "tokens")]


def _aggregate_net_counts(entries: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        entries.groupBy(*group_cols)
        .agg(*_sum_counts())
        .filter((col("documents") != 0) | (col("tokens") != 0))
    )
