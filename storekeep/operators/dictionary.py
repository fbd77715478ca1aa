"""Read data dictionary workbooks.

Each site has up to two workbooks: ``script``, updated by the maintenance job, and ``manual``, edited by hand.
A workbook is represented as an index sheet with one row per table, with the table's column sheet nested in that row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from storekeep.functions.cells import (
    resolve_layer,
    cell_table_name,
    extract_linked_sheet,
    extract_serial_layer,
)
from storekeep.functions.text import strip
from storekeep.operators.catalog import TABLE_KEY
from storekeep.operators.ordering import latest_by, with_row_number
from storekeep.operators.skew import balanced_join

SCRIPT_BOOK = "script"
MANUAL_BOOK = "manual"

# Row 1 of an index sheet is the header.
FIRST_ROW = 2

# Manually maintained cells that cannot be derived from a catalog.
CURATED_CELLS = (
    "category",
    "table_type",
    "schedule_frequency",
    "schedule_name",
    "script_name",
    "script_dir",
    "online_time",
    "collect_flg",
    "principal",
    "source_table",
    "source_table_comment",
    "incremental_flg",
    "remark",
)


def with_table_name(book_rows: DataFrame) -> DataFrame:
    """Add ``table_name``, parsed from each row's name cell, or null if the cell has no table name.

    Versions written by the jobs already have the column. It is preserved because a link formula loses the name's case.
    """
    return (
        book_rows
        if "table_name" in book_rows.columns
        else book_rows.withColumn("table_name", cell_table_name(col("name_cell")))
    )


def book_entries(book_rows: DataFrame, book: str, *cells: str) -> DataFrame:
    """Deduplicate a workbook by site and table, returning ``row_no`` and ``cells`` from the last row for each."""
    named_rows = with_table_name(book_rows.filter(col("book") == book)).filter(
        col("table_name").isNotNull()
    )
    return latest_by(
        named_rows.select(*TABLE_KEY, "row_no", *cells), TABLE_KEY, ["row_no"]
    )


def normalize_entries(book_rows: DataFrame) -> DataFrame:
    """Return each workbook's deduplicated entries with their occurrence count (``copies``), layer and linked sheet."""
    entry_key = ["site_id", "book", "table_name"]
    serial = col("serial_number")
    normalized = (
        with_table_name(book_rows)
        .filter(col("table_name").isNotNull())
        .select(
            *entry_key,
            "row_no",
            "serial_number",
            resolve_layer(col("layer"), serial).alias("layer"),
            extract_linked_sheet(col("link_location"), col("name_cell"), serial).alias(
                "sheet_name"
            ),
        )
    )
    return latest_by(normalized, entry_key, ["row_no"], count_as="copies").select(
        *entry_key, "row_no", "copies", "serial_number", "layer", "sheet_name"
    )


def table_loaders(book_rows: DataFrame, *cells: str) -> DataFrame:
    """Return each table in the manual workbook with the ``project_name`` that loads it."""
    project_name = strip("schedule_name").alias("project_name")
    return book_entries(book_rows, MANUAL_BOOK, "schedule_name", *cells).select(
        *TABLE_KEY, project_name, *cells
    )


def layer_spans(book_rows: DataFrame) -> DataFrame:
    """Return each layer's first and last row per workbook, and the number of rows from other layers in between."""
    book_key = ["site_id", "book"]
    row_layers = book_rows.filter(col("serial_number").isNotNull()).select(
        *book_key, "row_no", extract_serial_layer(col("serial_number")).alias("layer")
    )
    return (
        with_row_number(row_layers, book_key, ["row_no"], "place")
        .groupBy(*book_key, "layer")
        .agg(
            F.min("row_no").alias("first_row"),
            F.max("row_no").alias("last_row"),
            count("*").alias("row_count"),
            (F.max("place") - F.min("place") + 1 - count("*")).alias("foreign_rows"),
        )
    )


def merge_books(script_rows: DataFrame, manual_rows: DataFrame) -> DataFrame:
    """Return all script workbook rows, overwriting the curated cells of ``matched`` rows from the manual workbook.

    Blank manual cells also overwrite existing values. Tables found only in the manual workbook are not added.
    """
    script_book = with_table_name(script_rows.filter(col("book") == SCRIPT_BOOK)).drop(
        "matched"
    )
    manual_entries = book_entries(manual_rows, MANUAL_BOOK, *CURATED_CELLS).select(
        *TABLE_KEY, struct(*CURATED_CELLS).alias("curated")
    )
    is_matched = col("curated").isNotNull()
    return (
        balanced_join(script_book, manual_entries, TABLE_KEY, "left")
        .withColumns(
            {
                cell: when(is_matched, col("curated")[cell]).otherwise(col(cell))
                for cell in CURATED_CELLS
            }
        )
        .select(*script_book.columns, is_matched.alias("matched"))
    )
