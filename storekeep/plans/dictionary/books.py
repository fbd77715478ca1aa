"""Jobs that build, maintain and merge the books of the data dictionary.

A job that changes a book writes a new timestamped version and never modifies its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from storekeep.functions.cells import INDEX_SHEET
from storekeep.operators import dictionary, dictionary_upkeep, workbooks
from storekeep.operators.catalog import SOURCE, TABLE_KEY, MainSchema
from storekeep.operators.dictionary import CURATED_CELLS, SCRIPT_BOOK
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import SCHEMAS, read_catalog, read_table, read_tables
from storekeep.sources.versioned import VersionedFolder, VersionedTable
from storekeep.sources.xlsx import write_workbooks
from storekeep.sources.xlsx_cells import read_sheet_rows, read_workbook_files
from storekeep.workspace import materialize, create_small_df

_CATALOG_INPUTS = ("catalog_tables", "catalog_columns", "name_lists")


def _read_dictionary_rows(
    spark: SparkSession, data_dir: str, book_dir: str | None
) -> DataFrame:
    return (
        VersionedTable(spark, book_dir).read()
        if book_dir
        else read_table(spark, data_dir, "dictionary_rows")
    )


def dictionary_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw rows of all books to one entry per table, with its layer and linked sheet."""
    return dictionary.normalize_entries(read_table(spark, data_dir, "dictionary_rows"))


def layer_row_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last row of each layer in every book, and whether the layer's rows are contiguous."""
    return dictionary.layer_spans(read_table(spark, data_dir, "dictionary_rows"))


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalog tables that are missing from the script book and that maintenance would add."""
    entries = dictionary.book_entries(
        read_table(spark, data_dir, "dictionary_rows"), SCRIPT_BOOK
    )
    return dictionary_upkeep.missing_tables(
        entries, *read_tables(spark, data_dir, *_CATALOG_INPUTS)
    )


def unmatched_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables skipped by the design manual, the dictionary merge and the dictionary refresh."""
    return dictionary_upkeep.unmatched_tables(
        *read_tables(spark, data_dir, "dictionary_rows", *_CATALOG_INPUTS)
    )


def dictionary_column_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each script book entry's columns, refreshed from the catalog or left unchanged if no table matches."""
    rows = read_table(spark, data_dir, "dictionary_rows")
    entries = dictionary.book_entries(
        rows, SCRIPT_BOOK, "table_type", "table_comment", "sheet_columns"
    )
    return dictionary_upkeep.sheet_lines(
        dictionary_upkeep.refresh_entries(entries, *read_catalog(spark, data_dir))
    )


def dictionary_maintain(
    spark: SparkSession,
    data_dir: str,
    *,
    book_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each site's script book by adding missing tables to their layer and refreshing all entries.

    The full book is written to ``dictionary``. Pass that folder as ``book_dir`` to use it as the next run's input.
    """
    book = dictionary_upkeep.maintain_book(
        _read_dictionary_rows(spark, data_dir, book_dir),
        *read_tables(spark, data_dir, *_CATALOG_INPUTS),
    )
    published_df = JobOutput(spark, out_dir).publish("dictionary", book)
    return published_df.select(
        *TABLE_KEY,
        col("row_no").alias("new_row_no"),
        "layer",
        "table_type",
        "table_comment",
        "is_new",
    )


def dictionary_build_mysql(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the initial book for each site's allow-listed source tables, and write it to ``source_dictionary``."""
    empty_book = create_small_df(spark, [], SCHEMAS["dictionary_rows"])
    book = dictionary_upkeep.maintain_source_book(
        empty_book, *read_tables(spark, data_dir, *_CATALOG_INPUTS)
    )
    column_count = size("sheet_columns").cast("bigint").alias("column_count")
    published_df = JobOutput(spark, out_dir).publish("source_dictionary", book)
    return published_df.select(
        *TABLE_KEY,
        "row_no",
        "layer",
        "table_comment",
        column_count,
        "serial_number",
        "name_cell",
    )


def maintain_source_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    book_dir: str,
    schema: str = SOURCE.schema,
    allow_list: str = "mysql_allow",
    out_dir: str | None = None,
) -> DataFrame:
    """Update the source database's book at ``book_dir``, preserving manually curated cells.

    The full book is written as a new version of ``source_dictionary``.
    """
    existing_book = VersionedTable(spark, book_dir).read()
    catalog_inputs = read_tables(spark, data_dir, *_CATALOG_INPUTS)
    book = dictionary_upkeep.maintain_source_book(
        existing_book, *catalog_inputs, MainSchema(SOURCE.platform, schema), allow_list
    )
    published_df = JobOutput(spark, out_dir).publish("source_dictionary", book)
    cell_cols = (
        "table_comment",
        "sheet_columns",
        "category",
        "table_type",
        "schedule_name",
        "principal",
        "remark",
    )
    return published_df.select(
        *TABLE_KEY, col("row_no").alias("new_row_no"), "layer", "is_new", *cell_cols
    )


def dictionary_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    book_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the curated cells of the manual book into the script book, or into the book at ``book_dir``.

    The result is written to ``merged_dictionary``, and entries with no curated match to ``uncurated_entries``.
    """
    merged_book = dictionary.merge_books(
        _read_dictionary_rows(spark, data_dir, book_dir),
        read_table(spark, data_dir, "dictionary_rows"),
    )
    output = JobOutput(spark, out_dir)
    published_df = output.publish("merged_dictionary", merged_book)
    key_cols = ["site_id", "row_no", "table_name"]
    output.publish(
        "uncurated_entries",
        published_df.filter(~col("matched")).select(*key_cols).dropna(),
    )
    return published_df.select(
        *key_cols, "matched", "serial_number", "layer", "table_comment", *CURATED_CELLS
    )


def dictionary_workbook_export(
    spark: SparkSession,
    data_dir: str,
    *,
    book_dir: str | None = None,
    volume_rows: int = 500,
    regroup_layers: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all books, or the one at ``book_dir``, as hyperlinked spreadsheets for users to read and edit.

    Writes the files to a timestamped folder in ``workbooks`` and returns the rows read back from them. A layer cell is
    merged with the empty cells below it; ``regroup_layers`` merges each contiguous run of a layer, populated or not.
    """
    cells = workbooks.workbook_cells(
        _read_dictionary_rows(spark, data_dir, book_dir), volume_rows, regroup_layers
    )
    versioned_folder = VersionedFolder(
        spark, JobOutput(spark, out_dir).path("workbooks")
    )
    folder = versioned_folder.publish_files(lambda path: write_workbooks(cells, path))
    return import_workbook_folder(spark, folder=folder, out_dir=out_dir)


def dictionary_workbook_import(
    spark: SparkSession,
    data_dir: str,
    *,
    index_sheet: str = INDEX_SHEET,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the uploaded files in ``dictionary_workbooks`` as index rows with their column sheets.

    The rows are written to ``imported_rows``. An unreadable file is recorded in ``unreadable_workbooks`` with
    its error, and appears in the result with ``row_no`` 0 and ``readable`` set to false.
    """
    files = read_table(spark, data_dir, "dictionary_workbooks").select(
        "workbook_id", "site_id", "content"
    )
    valid_rows, error_rows = _store_import(
        workbooks.index_rows(read_sheet_rows(files), "workbook_id", index_sheet),
        out_dir,
    )
    all_rows = valid_rows.unionByName(error_rows, allowMissingColumns=True).withColumn(
        "readable", col("problem").isNull()
    )
    cell_cols = (*workbooks.INDEX_CELLS, "link_location", "sheet_columns")
    return all_rows.select("workbook_id", "row_no", "site_id", "readable", *cell_cols)


def import_workbook_folder(
    spark: SparkSession,
    *,
    folder: str,
    site_id: int | None = None,
    index_sheet: str = INDEX_SHEET,
    out_dir: str | None = None,
) -> DataFrame:
    """Import the spreadsheets under a folder using the ``dictionary_rows`` schema.

    A file named ``<site>_<book>.xlsx`` belongs to that book; any other is treated as a separate book under ``site_id``.
    Writes the same outputs as ``dictionary_workbook_import``.
    """
    files = workbooks.with_volume(read_workbook_files(spark, folder), site_id)
    valid_rows, _ = _store_import(
        workbooks.index_rows(read_sheet_rows(files), "path", index_sheet), out_dir
    )
    return workbooks.book_rows(valid_rows)


def _store_import(
    index_rows: DataFrame, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    rows = materialize(index_rows)
    output = JobOutput(index_rows.sparkSession, out_dir)
    error_rows = rows.dropna(subset="problem").drop(
        *workbooks.INDEX_CELLS, "link_location", "sheet_columns"
    )
    valid_rows = rows.filter(col("problem").isNull()).drop("problem")
    return output.publish("imported_rows", valid_rows), output.publish(
        "unreadable_workbooks", error_rows
    )
