"""Exact substring deduplication across documents, using a partitioned suffix array.

Identical windows have the same anchor, so suffixes can be partitioned by anchor and sorted in independent tasks:

1. Hash-partition documents into blocks. This is the only shuffle of full texts. Each block emits its distinct anchors.
2. Count anchors globally and send each block its shared anchors. An anchor that occurs once cannot be in a duplicate.
3. Extract each block's fragments for those anchors, deduplicate them and shuffle them by anchor.
4. Build a suffix array per partition to group identical windows and find the earliest document containing each.
5. In each block, merge the windows that also occur in an earlier document into spans, and remove those spans.

To handle skew, the distinct fragments of a hot anchor repeat steps 1 and 2 with anchors over longer substrings. Those
that are still hot are hash-partitioned as individual windows. Hashes are used only for partitioning; window equality
is always determined by comparing bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from xxhash import xxh32_intdigest

from storekeep.llm.anchors import Runs, compute_anchor_runs
from storekeep.llm.batches import (
    MEGABYTE,
    to_byte_buffer,
    from_byte_buffer,
    concat_ranges,
    text_bytes,
)
from storekeep.llm.suffix_sort import GRAM_BYTES, min_owner_per_window

MIN_LENGTH = 50
BLOCK_BYTES = 4 * MEGABYTE

_ROW_BYTES = 16
_LOAD_BYTES = 128
_BLOCKS_PER_TASK = 4
_MAX_INT64 = np.iinfo(np.int64).max

# Fraction of a window covered by an anchor at each level.
_ANCHOR_SHARES = (0.5, 0.8)
_FRAGMENT_WINDOWS = 1024

_ANCHORS_SCHEMA = "bucket int, tags array<int>, loads array<int>, block int"
_SHARED_ANCHORS_SCHEMA = "block int, anchors array<bigint>, hot array<boolean>"
_POSITIONS_SCHEMA = "starts array<int>, windows array<int>, originals array<int>"
_FRAGMENTS_SCHEMA = (
    f"part int, {_POSITIONS_SCHEMA}, owners array<bigint>, packed binary, block int"
)
_SPANS_SCHEMA = f"block int, {_POSITIONS_SCHEMA}"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def deduplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal removed ``spans`` (end exclusive) and ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in a document with a
    smaller id. Substrings are matched against the original input and never cross document boundaries. A span may end
    mid-character, so ``kept`` is binary. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. A text longer than ``block_bytes`` is processed by a single task, using
    memory proportional to its size regardless of how repetitive it is.
    """
    if min_length < GRAM_BYTES:
        raise ValueError(f"min_length must be at least {GRAM_BYTES}")
    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    search = _DuplicateSearch(
        min_length,
        max(parallelism, -(-total_bytes // block_bytes)),
        block_bytes // (4 * _LOAD_BYTES),
    )
    num_tasks = max(parallelism, search.blocks // _BLOCKS_PER_TASK)

    def group_by_key(rows: DataFrame, key: str):
        return rows.repartition(num_tasks, key).groupBy(key)

    blocks = group_by_key(
        texts.withColumn("block", pmod(F.hash("doc_id", "text"), lit(search.blocks))),
        "block",
    )

    def find_shared_anchors(anchors: DataFrame, level: int) -> DataFrame:
        shared = group_by_key(anchors, "bucket").applyInArrow(
            lambda bucket: search.shared_anchors(bucket), _SHARED_ANCHORS_SCHEMA
        )
        return shared.withColumn("level", lit(level))

    def cogroup_with_blocks(
        messages: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return blocks.cogroup(group_by_key(messages, "block")).applyInArrow(
            lambda block, group: func(block, group), schema
        )

    coarse_anchors = find_shared_anchors(
        blocks.applyInArrow(lambda block: search.list_anchors(block), _ANCHORS_SCHEMA),
        0,
    )
    # Shuffle here so the first-level results are computed once and reused by both downstream steps.
    coarse_anchors = coarse_anchors.repartition(num_tasks, "block")
    fine_anchors = find_shared_anchors(
        cogroup_with_blocks(coarse_anchors, search.list_finer_anchors, _ANCHORS_SCHEMA),
        1,
    )
    fragments = cogroup_with_blocks(
        coarse_anchors.union(fine_anchors), search.cut_fragments, _FRAGMENTS_SCHEMA
    )
    spans = group_by_key(fragments, "part").applyInArrow(
        lambda partition: search.repeated_spans(partition), _SPANS_SCHEMA
    )
    return cogroup_with_blocks(spans, search.remove_spans, _RESULT_SCHEMA)


class _Block:
    """A block's texts, concatenated in a deterministic order so that offsets match across passes."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"]
        self.data, self.bounds = to_byte_buffer(rows["text"].combine_chunks())

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def owners_at(self, offsets: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_MAX_INT64).to_numpy()[self.rows_at(offsets)]

    def merged(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each document and return their starts and sizes in order."""
        order = np.argsort(starts)
        # Put the row index in the upper bits so that spans never merge across documents.
        starts = (self.rows_at(starts[order]) << 32) + starts[order]
        max_ends = np.maximum.accumulate(starts + sizes[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_ends[:-1]
        return starts[is_boundary[:-1]].astype(np.int32), (
            max_ends[is_boundary[1:]] - starts[is_boundary[:-1]]
        ).astype(np.int32)

    def signed(self, rows: pa.Table) -> pa.Table:
        return rows.append_column("block", pa.repeat(self.number, len(rows)))


class _WindowFilter:
    """Filters a block's windows level by level, keeping only the first occurrence of each fragment.

    Occurrences in later documents are known duplicates and go in ``copies``. Occurrences in the same document go in
    ``echoes``, which store the original's start offset in the anchor field and are removed only where the original is.
    """

    def __init__(self, block: _Block, window_length: int, buckets: int):
        self._block = block
        self._length = window_length
        self._buckets = buckets
        self._bytes = block.data.tobytes()
        self.fragments = []
        self.copies = []
        self.echoes = []

    def runs(self, hot_runs: Runs | None = None) -> Runs:
        """Return first-level runs, or second-level runs within ``hot_runs``. Anchors are reduced to a bucket and a tag."""

        def compute_runs(
            data: np.ndarray, bounds: np.ndarray, anchor_fraction: float
        ) -> Runs:
            starts, windows, anchors = compute_anchor_runs(
                data, bounds, self._length, anchor_fraction
            )
            return Runs(
                starts,
                windows,
                (anchors % np.uint64(self._buckets << 32)).view(np.int64),
            )

        def refine_runs(batch: Runs) -> Runs:
            positions = concat_ranges(
                batch.starts, sizes := batch.windows + self._length - 1
            )
            fine_runs = compute_runs(
                self._block.data[positions],
                np.append(0, np.cumsum(sizes)),
                _ANCHOR_SHARES[1],
            )
            return fine_runs._replace(starts=positions[fine_runs.starts])

        if hot_runs is None:
            return compute_runs(self._block.data, self._block.bounds, _ANCHOR_SHARES[0])
        return Runs.joined(map(refine_runs, hot_runs.portions()))

    def sift(self, runs: Runs, shared_anchors: pa.Table, level: int) -> Runs:
        """Deduplicate the fragments with shared anchors. Return those with hot anchors and store the rest."""
        _, anchors, hot_mask = _explode_lists(
            shared_anchors.filter(pc.equal(shared_anchors["level"], level)),
            "block",
            "anchors",
            "hot",
        )
        distinct_runs = self._distinct(
            runs.pick(_is_in(runs.anchors, anchors)).cut(_FRAGMENT_WINDOWS)
        )
        is_hot = _is_in(distinct_runs.anchors, anchors[hot_mask])
        self.fragments.append(distinct_runs.pick(~is_hot))
        return distinct_runs.pick(is_hot)

    def scatter(self, hot_runs: Runs) -> None:
        """Split hot runs into distinct single-window fragments and store them keyed by content hash."""
        for batch in hot_runs.portions():
            single_windows = self._distinct(batch.cut(1))
            hashes = [
                xxh32_intdigest(self._bytes[start : start + self._length])
                for start in single_windows.starts.data
            ]
            self.fragments.append(single_windows._replace(anchors=np.array(hashes)))

    def _distinct(self, runs: Runs) -> Runs:
        data, first_offsets = self._bytes, {}
        ranges = zip(
            runs.starts.data,
            (runs.starts + runs.windows + self._length - 1).data,
            strict=True,
        )
        originals = np.fromiter(
            (first_offsets.setdefault(data[start:end], start) for start, end in ranges),
            np.int64,
        )
        in_later_doc = self._block.owners_at(runs.starts) != self._block.owners_at(
            originals
        )
        self.copies.append(runs.pick(in_later_doc))
        self.echoes.append(
            runs._replace(anchors=originals).pick(
                ~in_later_doc & (originals != runs.starts)
            )
        )
        return runs.pick(originals == runs.starts)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The deduplication stages. Each shuffles one row of arrays per destination instead of one row per item."""

    length: int
    blocks: int
    hot_load: int

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors."""
        block = _Block(rows)
        return block.signed(_compute_anchor_loads(self._sieve(block).runs()))

    def list_finer_anchors(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the distinct second-level anchors within a block's hot fragments."""
        block, fine_runs = _Block(rows), Runs.joined([])
        if pc.any(pc.list_flatten(shared_anchors["hot"])).as_py():
            window_filter = self._sieve(block)
            fine_runs = window_filter.runs(
                window_filter.sift(window_filter.runs(), shared_anchors, 0)
            )
        return block.signed(_compute_anchor_loads(fine_runs))

    def shared_anchors(self, bucket: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus, flagging the hot ones."""
        block_ids, tags, loads = _explode_lists(bucket, "block", "tags", "loads")
        tag_indices = pa.array(tags).dictionary_encode().indices.to_numpy()
        total_loads = np.bincount(tag_indices, loads)[tag_indices]
        is_shared = total_loads > 1
        anchors = (bucket["bucket"][0].as_py() << 32) | tags[is_shared].view(
            np.uint32
        ).astype(np.int64)
        return _collect_by_key(
            "block",
            block_ids[is_shared],
            anchors=anchors,
            hot=total_loads[is_shared] > self.hot_load,
        )

    def cut_fragments(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Group a block's fragments by partition. Block-local duplicates pass through as positions, without bytes."""
        window_filter = self._sieve(block := _Block(rows))
        window_filter.scatter(
            window_filter.sift(
                window_filter.runs(
                    window_filter.sift(window_filter.runs(), shared_anchors, 0)
                ),
                shared_anchors,
                1,
            )
        )
        starts, windows, anchors = Runs.joined(window_filter.fragments)
        positions = _cast_to_int32(starts=starts, windows=windows)
        partitions = _collect_by_key(
            "part",
            anchors % (2 * self.blocks),
            **positions,
            owners=block.owners_at(starts),
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        ranges = zip(
            partitions["starts"].to_numpy(),
            partitions["windows"].to_numpy(),
            strict=True,
        )
        compressed = [
            compress(block.data[concat_ranges(starts, windows + self.length - 1)])
            for starts, windows in ranges
        ]

        def build_passthrough(**columns: np.ndarray) -> pa.Table:
            return _collect_by_key(
                "part",
                np.full(len(columns["starts"]), block.number.as_py()),
                **_cast_to_int32(**columns),
            )

        starts, windows = block.merged(*Runs.joined(window_filter.copies)[:2])
        same_doc_runs = Runs.joined(window_filter.echoes)
        messages = [
            build_passthrough(
                starts=same_doc_runs.starts,
                windows=same_doc_runs.windows,
                originals=same_doc_runs.anchors,
            ),
            build_passthrough(starts=starts, windows=windows),
            partitions.append_column("packed", pa.array(compressed, pa.binary())),
        ]
        return block.signed(pa.concat_tables(messages, promote_options="default"))

    def repeated_spans(self, partition: pa.Table) -> pa.Table:
        """Return the runs of this partition's windows that also occur in an earlier document, grouped by block."""
        results = [
            partition.filter(partition["packed"].is_null()).select(
                ["block", "starts", "windows", "originals"]
            )
        ]
        if len(fragment_rows := partition.filter(partition["packed"].is_valid())):
            block_ids, starts, windows = self._search_fragments(fragment_rows)
            results.append(
                _collect_by_key(
                    "block", block_ids, **_cast_to_int32(starts=starts, windows=windows)
                )
            )
        return pa.concat_tables(results, promote_options="default")

    def remove_spans(self, rows: pa.Table, matches: pa.Table) -> pa.Table:
        """Remove the duplicate spans from a block's texts and return its result rows."""
        block = _Block(rows)
        is_same_doc = matches["originals"].is_valid()
        _, starts, windows = _explode_lists(
            matches.filter(pc.invert(is_same_doc)), "block", "starts", "windows"
        )
        is_duplicate = _ranges_to_mask(len(block.data), starts, windows)
        same_doc_runs = Runs(
            *_explode_lists(
                matches.filter(is_same_doc), "block", "starts", "windows", "originals"
            )[1:]
        )
        # An original may itself contain same-document repeats, so propagate once per level and once for single windows.
        for _ in range(len(_ANCHOR_SHARES) + 1):
            for starts, windows, originals in same_doc_runs.portions():
                is_duplicate[concat_ranges(starts, windows)] = is_duplicate[
                    concat_ranges(originals, windows)
                ]

        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        starts, sizes = block.merged(
            run_starts, run_ends - run_starts + self.length - 1
        )
        offsets = starts - block.bounds[block.rows_at(starts)]
        spans = pa.StructArray.from_arrays([offsets, offsets + sizes], ["start", "end"])
        span_offsets = np.searchsorted(starts, block.bounds)
        removed_before = np.append(0, np.cumsum(sizes))[span_offsets]
        deduplicated = from_byte_buffer(
            block.data[~_ranges_to_mask(len(block.data), starts, sizes)],
            block.bounds - removed_before,
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.bounds),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": deduplicated.cast(pa.binary()),
            }
        )

    def _sieve(self, block: _Block) -> _WindowFilter:
        return _WindowFilter(block, self.length, -(-self.blocks // _BLOCKS_PER_TASK))

    def _search_fragments(
        self, fragment_rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        block_ids, starts, windows, doc_ids = _explode_lists(
            fragment_rows, "block", "starts", "windows", "owners"
        )
        decompressed = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                fragment_rows["packed"].to_pylist(),
            )
        )
        fragments = from_byte_buffer(
            decompressed, np.append(0, np.cumsum(windows + self.length - 1))
        ).dictionary_encode()
        (data, bounds), fragment_ids = (
            to_byte_buffer(fragments.dictionary),
            fragments.indices.to_numpy(),
        )
        fragment_min_doc_ids = np.full(len(bounds) - 1, _MAX_INT64)
        np.minimum.at(fragment_min_doc_ids, fragment_ids, doc_ids)

        counts = np.diff(bounds) - self.length + 1
        window_min_doc_ids = min_owner_per_window(
            data,
            concat_ranges(bounds[:-1], counts),
            np.repeat(fragment_min_doc_ids, counts),
            self.length,
        )

        is_duplicate = window_min_doc_ids[
            concat_ranges((np.cumsum(counts) - counts)[fragment_ids], windows)
        ] < np.repeat(doc_ids, windows)
        positions = concat_ranges((block_ids.astype(np.int64) << 32) + starts, windows)[
            is_duplicate
        ]
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
        return (
            positions[run_starts] >> 32,
            positions[run_starts] & 0xFFFFFFFF,
            np.diff(run_starts, append=len(positions)),
        )


def _compute_anchor_loads(runs: Runs) -> pa.Table:
    """Return distinct anchors and their loads by bucket. Each run adds 1 to its anchor's load, or more if it is long."""
    anchors, loads = np.unique(
        np.repeat(runs.anchors, 1 + runs.windows // _LOAD_BYTES), return_counts=True
    )
    return _collect_by_key(
        "bucket", anchors >> 32, **_cast_to_int32(tags=anchors, loads=loads)
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _ranges_to_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the given ranges, which must not overlap."""
    boundaries = np.sort(np.concatenate([[0, size], starts, starts + lengths]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _cast_to_int32(**columns: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in columns.items()}


def _collect_by_key(key: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group by key and collect each column's values into a list."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets = np.append(group_starts, len(keys))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table({key: keys[order[group_starts]].astype(np.int32), **list_columns})


def _explode_lists(rows: pa.Table, key: str, *columns: str) -> list[np.ndarray]:
    """Explode list columns, returning the key of each element followed by each column's flattened values."""
    keys = np.repeat(
        rows[key].to_numpy(), pc.list_value_length(rows[columns[0]]).to_numpy()
    )
    return [keys, *(pc.list_flatten(rows[name]).to_numpy() for name in columns)]
