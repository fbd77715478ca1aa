"""Utilities for processing Arrow batches inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires a session, so call on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``size`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = np.cumsum(length_func(values).fill_null(0).to_numpy() + 1) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )
        # Workers are reused across tasks, and Arrow's pool would otherwise keep each at its peak memory usage.
        pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    compute: Callable[..., Sequence],
    slice_size: int = MEGABYTE,
) -> DataFrame:
    """Add the columns defined by ``output_ddl``, replacing existing columns with the same names.

    ``compute`` takes one Arrow array per input and returns the values of each output column. It is called on slices
    holding about ``slice_size`` bytes or list elements of the first input.
    """
    names, types = (schema := ddl_to_arrow_schema(output_ddl)).names, schema.types
    retained_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in names
    ]
    passthrough = [struct(*retained_cols).alias("carried")] if retained_cols else []
    input_df = df.select(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs)),
        *passthrough,
    )
    num_inputs = len(inputs)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, slice_size):
            results = zip(compute(*batch.columns[:num_inputs]), types, strict=True)
            columns = [
                *batch.columns[num_inputs:],
                *(pa.array(values, dtype) for values, dtype in results),
            ]
            yield pa.record_batch(
                columns, names=[*batch.schema.names[num_inputs:], *names]
            )

    result_df = input_df.mapInArrow(
        compute_batches,
        StructType([*input_df.schema[num_inputs:], *StructType.fromDDL(output_ddl)]),
    )
    return result_df.select("carried.*", *names) if retained_cols else result_df


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD. Spark accepts such bytes; Python does not."""
    return make_valid_utf8(col("text").cast("string"))


def text_or_empty() -> Column:
    """Return :func:`valid_text` with nulls replaced by the empty string."""
    return coalesce(valid_text(), lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets. The last offset is the total length."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and their offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
