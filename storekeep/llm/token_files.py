"""Read and write a corpus as binary token files with random access to individual documents.

The folder contains files in the :mod:`storekeep.llm.seekable` format, named in document order, and a Parquet table
``_manifest`` that lists them. Spark commits the manifest last, so a missing manifest indicates an incomplete write.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from storekeep.llm.batches import (
    ddl_to_arrow_schema,
    concat_ranges,
    slice_batches,
    text_or_empty,
)
from storekeep.llm.blocks import get_shuffle_partitions, assign_range_blocks
from storekeep.llm.seekable import TokenFileStats, FrameReader, write_frames
from storekeep.llm.storage import (
    repartition_files,
    new_file,
    open_file,
    resolve_new_output_path,
)
from storekeep.llm.tokenizing import CHUNK_BYTES, TextEncoder
from storekeep.sources.files import SharedPath
from storekeep.workspace import write_through

FILE_TOKENS = 1 << 27

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, ids binary"
_MAX_DOCUMENTS_PER_FILE = 1 << 19
_TOKEN_BATCH_SIZE = 1 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_id: int,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new folder in ascending ``doc_id`` order.

    Files roll over once they reach ``tokens_per_file`` tokens; documents are never split. Token ids use two bytes if
    they all fit, otherwise four. A null text is treated as empty and yields only ``eos_id``. Rows with a null
    ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text hash. Empty input produces
    an empty manifest.
    """
    spark = documents.sparkSession
    schema = ddl_to_arrow_schema(_MANIFEST_SCHEMA)
    root = resolve_new_output_path(spark, folder)
    encoder = TextEncoder(spark, tokenizer_file)

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in slice_batches(batches, "text", CHUNK_BYTES):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder(batch["text"]), strict=True
            ):
                yield doc_id, np.append(token_ids.values.to_numpy(), eos_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode(batches)
        for file_index, first_doc in zip(count(), encoded):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{file_index:05d}.zst"
            )
            width = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
            with new_file(f"{root}/{file_name}") as stream:
                stats = write_frames(
                    stream,
                    _take_documents_for_file(
                        chain([first_doc], encoded), tokens_per_file
                    ),
                    width,
                )
            yield pa.record_batch(
                [[value] for value in (file_name, *stats)], schema=schema
            )

    sort_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("tie")
    )
    with_blocks, num_blocks = assign_range_blocks(
        documents.select(sort_key.alias("order"), text_or_empty().alias("text")),
        "order",
    )
    sorted_docs = (
        with_blocks.repartitionById(num_blocks, "block")
        .sortWithinPartitions("order")
        .select("order.doc_id", "text")
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/_manifest/files"
    )


def token_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``path``, counts, document id range and ``start`` (its global token offset)."""
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    path = concat(lit(f"{SharedPath(spark, folder).absolute()}/"), "file")
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/_manifest/files")
    return files.select(
        path.alias("path"), *TokenFileStats._fields, token_offset.alias("start")
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids``, packed as little-endian 32-bit integers.

    If ``requested_docs`` is given, only files whose range covers one of its ``doc_id`` values are opened, and only the
    matching frames are read and decompressed. Null and unmatched ids produce no rows. A checksum mismatch in a frame
    fails the read.
    """
    files = token_file_manifest(spark, folder)
    if requested_docs is None:
        files = repartition_files(files.select("path", "start")).withColumn(
            "frames", lit(None).cast("array<bigint>")
        )
    else:
        doc_ids = write_through(
            requested_docs.select(col("doc_id").cast("bigint")).dropna().distinct()
        )
        candidate_files = repartition_files(
            write_through(_prune_files_by_doc_id(files, doc_ids))
        )
        frames = candidate_files.mapInArrow(
            _list_frames, "path string, start bigint, frame bigint, doc_id bigint"
        )
        matched_frames = frames.join(doc_ids, "doc_id", "left_semi")
        files = matched_frames.groupBy("path", "start").agg(
            sort_array(collect_list("frame")).alias("frames")
        )
        files = files.repartition(get_shuffle_partitions(files))
    return files.mapInArrow(
        partial(_read_frames, schema=ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)),
        _DOCUMENTS_SCHEMA,
    )


def _prune_files_by_doc_id(manifest: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return ``path`` and ``start`` for the files whose id range covers any of ``doc_ids``.

    The ranges are sorted, so tasks use binary search. They take 24 bytes per file of :data:`FILE_TOKENS` tokens.
    """
    id_ranges = (
        manifest.select("start", "min_doc_id", "max_doc_id")
        .dropna()
        .toArrow()
        .sort_by("start")
    )
    starts, min_ids, max_ids = (column.to_numpy() for column in id_ranges.columns)

    def find_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            first = np.searchsorted(max_ids, ids)
            end = np.searchsorted(min_ids, ids, "right")
            yield pa.record_batch(
                {"start": starts[np.unique(concat_ranges(first, end - first))]}
            )

    return manifest.join(
        doc_ids.mapInArrow(find_files, "start bigint").distinct(), "start"
    ).select("path", "start")


def _take_documents_for_file(
    documents: Iterator[tuple], tokens_per_file: int
) -> Iterator[tuple]:
    """Yield documents until the file's token or document limit is reached, leaving the rest in the iterator."""
    token_count = 0
    for doc_count, (doc_id, token_ids) in enumerate(documents, 1):
        yield doc_id, token_ids
        token_count += len(token_ids)
        if token_count >= tokens_per_file or doc_count == _MAX_DOCUMENTS_PER_FILE:
            return


def _list_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, path in enumerate(batch["path"].to_pylist()):
            with open_file(path) as file:
                doc_ids = FrameReader(file).doc_ids
            repeated = batch.take(np.full(len(doc_ids), index))
            yield repeated.append_column(
                "frame", pa.array(np.arange(len(doc_ids)))
            ).append_column("doc_id", doc_ids)


def _read_frames(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["path"]) as file:
            reader = FrameReader(file)
            frames = (
                np.arange(len(reader.doc_ids))
                if row["frames"] is None
                else np.array(row["frames"])
            )
            for chunk in np.split(
                frames,
                1 + np.flatnonzero(np.diff(reader.starts[frames] // _TOKEN_BATCH_SIZE)),
            ):
                packed = [reader.ids(frame).astype("<u4").tobytes() for frame in chunk]
                starts = row["start"] + reader.starts[chunk]
                yield pa.record_batch(
                    [reader.doc_ids.take(chunk), starts, packed], schema=schema
                )
