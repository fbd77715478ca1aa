"""Hierarchical heading numbering, such as 1, 1.1 and 1.1.1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count_if,
    grouping_id,
    when,
    zeroifnull,
)

from storekeep.functions.numbers import integer_divide
from storekeep.operators.ordering import with_row_number


def catalog_headings(tables: DataFrame) -> DataFrame:
    """Build the headings for each site's catalog: platforms at level 1, schemas at 2 and tables at 3."""
    path_cols = ["platform", "schema_name", "table_name"]
    headings = (
        tables.groupingSets(
            [["site_id", *path_cols[:depth]] for depth in (1, 2, 3)],
            "site_id",
            *path_cols,
        )
        .agg((3 - bit_count(grouping_id())).alias("heading_level"))
        .withColumn("title", coalesce(*reversed(path_cols)))
    )
    return with_row_number(headings, ["site_id"], path_cols, "pos").select(
        "site_id", "pos", "heading_level", "title"
    )


def number_headings(
    headings: DataFrame,
    document_col: str,
    position_col: str = "pos",
    level_col: str = "heading_level",
    title_col: str = "title",
    max_level: int = 3,
    block_positions: int = 100_000,
) -> DataFrame:
    """Add ``outline_no`` and ``numbered_title`` to the headings of each document.

    Each heading increments its level's counter and resets deeper levels. Rows outside levels 1 to ``max_level``
    are not numbered. Positions must be integers, unique within a document. Counters are computed per block of
    positions and carried forward by one summary row per block, so a long document is distributed across tasks.
    """
    levels = range(1, max_level + 1)
    depth = col(level_col)
    block_keys = [document_col, "_block"]
    in_block = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    across_blocks = Window.partitionBy(document_col).orderBy("_block")
    preceding = across_blocks.rowsBetween(Window.unboundedPreceding, -1)

    # Each counter is the running count of headings at its level minus the count at its last reset.
    running_counts = (
        headings.withColumn(
            "_block", integer_divide(col(position_col), block_positions)
        )
        .withColumns({f"_seen{k}": count_if(depth == k).over(in_block) for k in levels})
        .withColumns(
            {
                f"_reset{k}": F.max(
                    when(depth.between(1, k - 1), col(f"_seen{k}"))
                ).over(in_block)
                for k in levels
            }
        )
    )
    block_offsets = (
        running_counts.groupBy(*block_keys)
        .agg(
            *(
                F.max(f"_{name}{k}").alias(f"_{name}{k}")
                for k in levels
                for name in ("seen", "reset")
            )
        )
        .withColumns(
            {
                f"_before{k}": F.sum(f"_seen{k}").over(across_blocks) - col(f"_seen{k}")
                for k in levels
            }
        )
        .withColumns(
            {
                f"_base{k}": F.max(col(f"_before{k}") + col(f"_reset{k}")).over(
                    preceding
                )
                for k in levels
            }
        )
        .select(
            *block_keys,
            *(
                (col(f"_before{k}") - zeroifnull(f"_base{k}")).alias(f"_carry{k}")
                for k in levels
            ),
        )
    )
    counters = {
        k: col(f"_seen{k}") + coalesce(-col(f"_reset{k}"), col(f"_carry{k}"))
        for k in levels
    }
    outline_no = concat_ws(
        ".",
        *(when(depth >= k, counter.cast("string")) for k, counter in counters.items()),
    )
    return (
        running_counts.join(block_offsets, block_keys)
        .select(
            *headings.columns,
            when(depth.between(1, max_level), outline_no).alias("outline_no"),
        )
        .withColumn("numbered_title", concat_ws(" ", "outline_no", title_col))
    )
