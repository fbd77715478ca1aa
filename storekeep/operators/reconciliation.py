"""Row-level reconciliation of a source table against its replica."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from storekeep.functions.quoting import quote_identifier
from storekeep.operators.skew import filter_by_keys

DIFFERENCES_SCHEMA = """
    table_name string, row_key string, source_rows bigint, replica_rows bigint, missing_rows bigint,
    surplus_rows bigint, changed_columns string"""


def diff_rows(table_name: str, source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the keys, as strings, that have unmatched rows on either side. The first column is the key.

    Equal rows are matched one-to-one, with null equal to null and NaN equal to NaN. If a key has exactly one
    unmatched row on each side, ``changed_columns`` lists the columns that differ.

    The first pass shuffles only a checksum per key (a sum of 64-bit row hashes). Full rows are compared only for
    keys with mismatched checksums, which are rare in a healthy replica.
    """

    def to_signed_rows(df: DataFrame, sign: int) -> DataFrame:
        values = [
            expr(comparable_sql(*field)).alias(f"value_{i}")
            for i, field in enumerate(source.dtypes)
        ]
        return df.select(
            struct(values[0]).alias("key"),
            struct(*values).alias("row"),
            lit(sign).alias("sign"),
        )

    combined = to_signed_rows(source, 1).union(to_signed_rows(replica, -1))
    row = col("row")
    sign = col("sign")
    fields = combined.schema["row"].dataType.names
    digest = row_hash([row[name] for name in fields])
    diff_keys = (
        combined.groupBy("key")
        .agg(F.sum(digest * sign).alias("sum"))
        .filter(col("sum") != 0)
        .select("key")
    )

    missing = greatest("excess", lit(0))
    surplus = greatest(-col("excess"), lit(0))
    src_row = F.max(when(missing > 0, row))
    dst_row = F.max(when(surplus > 0, row))
    changed = (
        when(~src_row[f].eqNullSafe(dst_row[f]), name)
        for f, name in zip(fields, source.columns, strict=True)
    )
    return (
        filter_by_keys(combined, diff_keys)
        .groupBy("key", "row")
        .agg(count_if(sign > 0).alias("originals"), F.sum(sign).alias("excess"))
        .groupBy("key")
        .agg(
            lit(table_name).alias("table_name"),
            col("key")[fields[0]].cast("string").alias("row_key"),
            F.sum("originals").alias("source_rows"),
            F.sum(col("originals") - col("excess")).alias("replica_rows"),
            F.sum(missing).alias("missing_rows"),
            F.sum(surplus).alias("surplus_rows"),
            when(
                (F.sum(missing) == 1) & (F.sum(surplus) == 1), concat_ws(",", *changed)
            ).alias("changed_columns"),
        )
        .filter(col("missing_rows") + col("surplus_rows") > 0)
        .drop("key")
    )


def row_hash(values: Sequence[Column]) -> Column:
    """Compute a 64-bit hash as a decimal to avoid overflow in sums. Includes null flags, as xxhash64 skips nulls."""
    return xxhash64(*values, *(value.isNull() for value in values)).cast(
        "decimal(28,0)"
    )


def comparable_sql(col_name: str, dtype: str) -> str:
    """Return column SQL with nested types as JSON, since maps are not comparable and hashing skips array nulls."""
    return (
        f"to_json({quote_identifier(col_name)})"
        if "<" in dtype
        else quote_identifier(col_name)
    )
