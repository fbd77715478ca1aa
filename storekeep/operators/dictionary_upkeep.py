"""Sync the data dictionary's script workbook with the live catalogs.

An entry is looked up in the serving database if its ``table_type`` is 'gp' (case-insensitive), and otherwise in
the warehouse. There is no fallback from one to the other.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode,
    row_number,
    struct,
    when,
)

from storekeep.functions.cells import (
    resolve_layer,
    cell_table_name,
    build_index_link,
    generate_serial_number,
    build_sheet_link,
)
from storekeep.functions.layers import dictionary_type_name, layer_rank, table_layer
from storekeep.functions.text import null_to_empty, render_template
from storekeep.operators.catalog import (
    SERVING,
    SOURCE,
    TABLE_KEY,
    WAREHOUSE,
    MainSchema,
    described_tables,
    is_described_column,
    join_columns,
    with_column_list,
)
from storekeep.operators.dictionary import (
    CURATED_CELLS,
    FIRST_ROW,
    MANUAL_BOOK,
    SCRIPT_BOOK,
    book_entries,
)
from storekeep.operators.manual import tables_left_out
from storekeep.operators.name_lists import apply_allow_list, apply_deny_list
from storekeep.operators.ordering import with_row_number, collect_sorted
from storekeep.operators.skew import balanced_join
from storekeep.workspace import materialize, store_and_sum

ENTRY_CELLS = (
    "serial_number",
    "layer",
    "name_cell",
    "table_comment",
    *CURATED_CELLS,
    "link_location",
    "sheet_columns",
)


def _entry_source() -> Column:
    return when(lower("table_type") == SERVING.platform, SERVING.platform).otherwise(
        WAREHOUSE.platform
    )


def _live_names(tables: DataFrame, platform: str) -> DataFrame:
    return tables.select(*TABLE_KEY, lit(platform).alias("source"), "table_id")


def live_sheets(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each live table's ``source``, comment and column sheet in data dictionary format."""
    in_serving = col("source") == SERVING.platform
    type_name = when(in_serving, dictionary_type_name(col("column_type"))).otherwise(
        col("column_type")
    )
    sheet_row = struct("column_name", type_name.alias("column_type"), "column_comment")
    live_tables = tables.filter(WAREHOUSE.matches() | SERVING.matches()).select(
        "table_id",
        *TABLE_KEY,
        col("platform").alias("source"),
        null_to_empty("table_comment").alias("live_comment")
    )
    return (
        join_columns(live_tables, columns, "left")
        .filter(~in_serving | is_described_column())
        .groupBy(*live_tables.columns)
        .agg(
            collect_sorted("ordinal", sheet_row.alias("line"))["line"].alias(
                "live_sheet"
            )
        )
        .drop("table_id")
    )


def refresh_entries(
    entries: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Update each entry's comment and column sheet from its live table.

    ``origin`` is the source platform, or 'kept' if the entry has no live table and is left unchanged.
    """
    return (
        entries.withColumn("source", _entry_source())
        .join(live_sheets(tables, columns), [*TABLE_KEY, "source"], "left")
        .withColumns(
            {
                "table_comment": coalesce("live_comment", "table_comment"),
                "sheet_columns": coalesce("live_sheet", "sheet_columns"),
                "origin": when(col("live_comment").isNull(), "kept").otherwise(
                    col("source")
                ),
            }
        )
        .select(*entries.columns, "origin")
    )


def sheet_lines(refreshed_entries: DataFrame) -> DataFrame:
    """Explode the column sheets from :func:`refresh_entries` into one row per line, numbered from 1."""
    return refreshed_entries.select(
        *TABLE_KEY, "origin", posexplode("sheet_columns").alias("pos", "line")
    ).select(*TABLE_KEY, (col("pos") + 1).alias("line_no"), "origin", "line.*")


def missing_tables(
    entries: DataFrame, tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Return the live tables that have no dictionary entry, with their ``source`` and layer.

    Warehouse tables are filtered by a deny list and serving tables by an allow list. The warehouse takes
    precedence, but a name denied there can still be included from the serving database.
    """
    warehouse_tables = apply_deny_list(
        WAREHOUSE.tables(tables), name_lists, "hive_deny"
    )
    serving_tables = apply_allow_list(
        described_tables(tables, columns), name_lists, "gp_allow"
    )
    warehouse_id = F.max(when(col("source") == WAREHOUSE.platform, col("table_id")))
    return (
        _live_names(warehouse_tables, WAREHOUSE.platform)
        .unionByName(_live_names(serving_tables, SERVING.platform))
        .groupBy(*TABLE_KEY)
        .agg(
            when(warehouse_id.isNull(), SERVING.platform)
            .otherwise(WAREHOUSE.platform)
            .alias("source"),
            coalesce(warehouse_id, F.max("table_id")).alias("table_id"),
        )
        .join(entries, list(TABLE_KEY), "left_anti")
        .withColumn("layer", table_layer(col("table_name")))
    )


def _assign_unique_serials(
    new_entries: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Assign each new entry a serial number that is unique within its site.

    On a collision, an existing entry keeps the serial, or else the first new entry by name. The others retry.
    """
    serial = col("serial_number")
    table_name = col("table_name")
    # Deduplicate existing serials so that duplicates among existing entries do not count as collisions.
    used_serials = existing_entries.select("site_id", serial).distinct()
    needs_retry = (
        row_number().over(Window.partitionBy("site_id", serial).orderBy(table_name)) > 1
    )
    entries = new_entries.withColumn("draws", lit(True)).unionByName(
        used_serials, allowMissingColumns=True
    )
    for attempt in count():
        candidate_serial = when(
            col("draws"), generate_serial_number(col("layer"), table_name, attempt)
        ).otherwise(serial)
        candidates = entries.withColumn("serial_number", candidate_serial).withColumn(
            "draws", needs_retry
        )
        entries, collision_count = store_and_sum(candidates, col("draws"))
        if not collision_count:
            return entries.filter(table_name.isNotNull()).drop("draws")


def _assign_row_positions(
    existing_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Compute each entry's ``layer``, ``serial_number``, new ``row_no`` and ``is_new``, sorting without the other cells.

    Existing entries keep their order. New entries follow the last entry of their layer, sorted by name, and layers
    not yet in the workbook are appended at the end.
    """
    existing_positions = existing_entries.select(
        *TABLE_KEY,
        "layer",
        "serial_number",
        col("row_no").alias("after_row"),
        lit(False).alias("is_new")
    )
    layer_ends = existing_positions.groupBy("site_id", "layer").agg(
        F.max("after_row").alias("after_row")
    )
    new_positions = balanced_join(
        _assign_unique_serials(new_entries, existing_entries),
        layer_ends,
        ["site_id", "layer"],
        "left",
    )
    positions = existing_positions.unionByName(
        new_positions.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    ranked = positions.withColumns(
        {"at_end": col("after_row").isNull(), "layer_rank": layer_rank(col("layer"))}
    )
    sort_keys = ["at_end", "after_row", "is_new", "layer_rank", "table_name"]
    return with_row_number(ranked, ["site_id"], sort_keys, "row_no", start=FIRST_ROW)


def _to_script_book(
    positions: DataFrame, existing_entries: DataFrame, **new_cells: Column
) -> DataFrame:
    """Build script workbook rows: existing entries keep their cells, new ones get a sheet link, and all get a back link."""
    new_cells["link_location"] = render_template("'{sheet}'!A1", sheet="serial_number")
    return (
        positions.join(
            existing_entries.drop("row_no", "layer", "serial_number"),
            list(TABLE_KEY),
            "left",
        )
        .withColumns(
            {
                name: when(col("is_new"), value).otherwise(col(name))
                for name, value in new_cells.items()
            }
        )
        .withColumns(
            {"book": lit(SCRIPT_BOOK), "back_link": build_index_link(col("row_no"))}
        )
        .select(
            "site_id",
            "book",
            "row_no",
            "table_name",
            *ENTRY_CELLS,
            "back_link",
            "is_new"
        )
    )


def maintain_book(
    book_rows: DataFrame, tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Build the next version of each site's script workbook, flagging added entries with ``is_new``.

    Existing entries keep their order, serial number and curated cells. New entries follow the last entry of their
    layer, sorted by name, and new layers are appended at the end. All are then refreshed from their live tables.
    The operation is idempotent: the result is a valid workbook, and running on it again changes nothing.
    """
    layer = resolve_layer(col("layer"), col("serial_number"))
    table_name = col("table_name")
    existing_entries = materialize(
        book_entries(book_rows, SCRIPT_BOOK, "serial_number", "layer").withColumn(
            "layer", layer
        )
    )
    link_formula = build_sheet_link(col("serial_number"), table_name)
    book = _to_script_book(
        _assign_row_positions(
            existing_entries,
            missing_tables(existing_entries, tables, columns, name_lists).drop(
                "table_id"
            ),
        ),
        book_entries(book_rows, SCRIPT_BOOK, *ENTRY_CELLS),
        # Names that do not round-trip through the formula are written as plain text with a link.
        name_cell=when(
            cell_table_name(link_formula) == table_name, link_formula
        ).otherwise(table_name),
        table_type=when(col("source") == SERVING.platform, "GP").otherwise("Hive"),
    )
    return refresh_entries(book, tables, columns).drop("origin")


def maintain_source_book(
    book_rows: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    name_lists: DataFrame,
    source: MainSchema = SOURCE,
    allow_list: str = "mysql_allow",
) -> DataFrame:
    """Update a source database's workbook like :func:`maintain_book`, or create one if ``book_rows`` is empty.

    Live tables are those on the allow list with at least one column, and layers are derived from table names. An entry
    keeps its comment and sheet if its table was dropped or is not allowed, or if its type is 'gp'.
    """
    sheet_row = struct(
        lower("column_name").alias("column_name"), "column_type", "column_comment"
    )
    allowed_tables = apply_allow_list(source.tables(tables), name_lists, allow_list)
    layer = table_layer(col("table_name"))
    metadata = struct(
        null_to_empty("table_comment").alias("comment"),
        col("column_list.line").alias("sheet"),
    )
    live_tables = materialize(
        with_column_list(allowed_tables, columns, sheet_row.alias("line")).select(
            *TABLE_KEY, metadata.alias("live")
        )
    )
    existing_entries = book_entries(book_rows, SCRIPT_BOOK, "serial_number").withColumn(
        "layer", layer
    )
    new_entries = live_tables.join(
        existing_entries, list(TABLE_KEY), "left_anti"
    ).select(*TABLE_KEY, layer.alias("layer"))
    link_formula = build_sheet_link(col("serial_number"), col("table_name"))
    book = _to_script_book(
        _assign_row_positions(existing_entries, new_entries),
        book_entries(book_rows, SCRIPT_BOOK, *ENTRY_CELLS),
        name_cell=link_formula,
    )
    live_metadata = when(_entry_source() != SERVING.platform, col("live"))
    return (
        book.join(live_tables, list(TABLE_KEY), "left")
        .withColumn(
            "table_comment", coalesce(live_metadata["comment"], "table_comment")
        )
        .withColumn("sheet_columns", coalesce(live_metadata["sheet"], "sheet_columns"))
        .select(*book.columns)
    )


def unmatched_tables(
    book_rows: DataFrame, tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Return the tables skipped by the documentation jobs, with one row per table and ``reason``.

    The reason is 'no_columns' when generating the manual, 'no_manual_entry' when merging workbooks, and
    'no_live_table' when refreshing entries.
    """
    script_entries = book_entries(book_rows, SCRIPT_BOOK, "table_type").withColumn(
        "source", _entry_source()
    )
    live_tables = _live_names(WAREHOUSE.tables(tables), WAREHOUSE.platform).unionByName(
        _live_names(described_tables(tables, columns), SERVING.platform)
    )
    manual_entries = book_entries(book_rows, MANUAL_BOOK).select(
        *TABLE_KEY, lit(True).alias("curated")
    )
    reasons = array(
        when(col("curated").isNull(), "no_manual_entry"),
        when(col("table_id").isNull(), "no_live_table"),
    )
    return (
        script_entries.join(manual_entries, list(TABLE_KEY), "left")
        .join(live_tables, [*TABLE_KEY, "source"], "left")
        .select(*TABLE_KEY, explode(array_compact(reasons)).alias("reason"))
        .unionByName(
            tables_left_out(tables, columns, name_lists).withColumn(
                "reason", lit("no_columns")
            )
        )
    )
