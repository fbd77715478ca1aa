"""Convert the data dictionary to and from the spreadsheet layout that users read and edit.

A workbook has an index sheet with one row of 17 cells per table. Each table's sheet has its name in
B1, its comment in B2 and its columns from row 4. A book is split into volumes of consecutive rows, so that each
file stays small enough to open and no task holds a whole site. A file is named ``<site>_<book>.xlsx``, or
``<site>_<book>_<n>.xlsx``, where ``n`` is the volume's row offset within the book.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    char,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lag,
    lit,
    lower,
    map_keys,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    try_url_decode,
    url_encode,
    when,
    zeroifnull,
)

from storekeep.functions.cells import (
    INDEX_SHEET,
    resolve_layer,
    extract_link_target,
    build_index_link,
    extract_serial_layer,
    target_sheet,
)
from storekeep.functions.text import empty_to_null, render_template
from storekeep.operators.dictionary import CURATED_CELLS, FIRST_ROW, with_table_name
from storekeep.operators.ordering import collect_sorted
from storekeep.operators.skew import balanced_join
from storekeep.workspace import materialize

INDEX_CELLS = (
    "serial_number",
    "layer",
    *CURATED_CELLS[:2],
    "name_cell",
    "table_comment",
    *CURATED_CELLS[2:],
)
SHEET_CELLS = ("column_name", "column_type", "column_comment")

_FIRST_COLUMN_ROW = 4
_LAYER_COLUMN = INDEX_CELLS.index("layer")
_NAME_COLUMN = INDEX_CELLS.index("name_cell")
_FILE_NAME_PATTERN = r"(?:\A|/)(-?\d+)_([^/]*?)(?:_(-?\d+))?\.xlsx\z"
# To prevent formula injection, only internal links become formulas; other text starting with "=" must not be evaluated.
# Spreadsheet applications reject formulas with a string literal longer than 255 characters.
_INTERNAL_LINK_PATTERN = r"""(?i)\A=HYPERLINK\("#[^"]+", ?"[^"]{0,255}"\)\z"""


def _line_struct(
    sheet_no: Column,
    sheet: Column,
    row_no: Column | int,
    values: Sequence[Column | str],
) -> Column:
    position_cols = [
        sheet_no.alias("sheet_no"),
        sheet.alias("sheet"),
        lit(row_no).cast("bigint").alias("row_no"),
    ]
    return struct(*position_cols, array(*values).cast("array<string>").alias("values"))


def _assign_workbook_positions(rows: DataFrame, volume_rows: int) -> DataFrame:
    """Add each row's ``file``, its ``line_no`` in that file's index, and the name of its ``own_sheet`` if any.

    A table's sheet is named after its serial number, falling back to its line number if the serial number is missing,
    duplicated or invalid. A link formula in the name cell is rewritten to target that sheet.
    """
    row_index = col("row_no") - FIRST_ROW
    serial_number = col("serial_number")
    row_offset = row_index - pmod(row_index, volume_rows)
    serial_count = count("*").over(Window.partitionBy("file", lower(serial_number)))
    is_valid_sheet_name = serial_number.rlike(r"\A[A-Za-z]{1,9}_\w{1,21}\z") & (
        serial_count == 1
    )
    sheet_name = when(is_valid_sheet_name, serial_number).otherwise(
        render_template("row {n}", n="line_no")
    )
    link_replacement = render_template("$1'{sheet}'!A1", sheet="own_sheet")
    updated_link = when(
        col("own_sheet").isNotNull(),
        regexp_replace("name_cell", r'\A([^"]*"#)[^"]+', link_replacement),
    )
    return (
        with_table_name(rows)
        .withColumn(
            "file",
            render_template(
                "{site}_{book}_{n}.xlsx",
                site="site_id",
                book=url_encode("book"),
                n=row_offset,
            ),
        )
        .withColumn("line_no", col("row_no") - row_offset)
        .withColumn("own_sheet", when(col("sheet_columns").isNotNull(), sheet_name))
        .withColumn(
            "name_cell",
            when(updated_link.rlike(_INTERNAL_LINK_PATTERN), updated_link).otherwise(
                col("name_cell")
            ),
        )
    )


def _with_layer_ranges(positioned_rows: DataFrame, regroup: bool) -> DataFrame:
    """Compute the merge ranges of the layer column, setting ``last_line`` on the first row of each multi-row range.

    A cell is merged into the one above only if its serial number encodes the same layer, so no layer is lost on import.
    Each contiguous run of a layer gets its own range, since overlapping ranges make a workbook unreadable.
    """
    line_no = col("line_no")
    layer_cell = col("layer")
    serial_layer = extract_serial_layer(col("serial_number"))
    layer = resolve_layer(layer_cell, col("serial_number"))
    file_window = Window.partitionBy("file").orderBy(line_no)
    merges_with_previous = (
        (layer == lag(layer).over(file_window))
        & (layer == serial_layer)
        & (layer_cell.isNull() | regroup)
    )
    is_range_start = line_no == col("top_line")
    last_line = F.max(line_no).over(Window.partitionBy("file", "top_line"))
    return (
        positioned_rows.withColumn("covered", merges_with_previous.eqNullSafe(True))
        .withColumn("top_line", F.max(when(~col("covered"), line_no)).over(file_window))
        .withColumn("layer", when(is_range_start, layer if regroup else layer_cell))
        .withColumn(
            "last_line", when(is_range_start & (last_line > line_no), last_line)
        )
    )


def _sheet_lines(positioned_rows: DataFrame) -> DataFrame:
    """Build the rows of every sheet, each with an array of cell ``values`` starting at column A."""
    line_no = col("line_no")
    sheet = col("own_sheet")

    def build_index_row(row_no: Column | int, *values: Column | str) -> Column:
        return array(
            _line_struct(lit(1).cast("bigint"), lit(INDEX_SHEET), row_no, values)
        )

    def build_table_sheet_row(row_no: Column | int, *values: Column | str) -> Column:
        return _line_struct(line_no, sheet, row_no, values)

    def build_column_row(column: Column, index: Column) -> Column:
        return build_table_sheet_row(
            index + _FIRST_COLUMN_ROW,
            *(column[name] for name in SHEET_CELLS),
            (index + 1).cast("string"),
        )

    table_header = array(
        build_table_sheet_row(
            1, lit("table_name"), "table_name", lit(None), build_index_link(line_no)
        ),
        build_table_sheet_row(2, lit("table_comment"), "table_comment"),
        build_table_sheet_row(3, *map(lit, (*SHEET_CELLS, "line"))),
    )
    entry = build_index_row(line_no, *INDEX_CELLS)
    sheet_rows = when(sheet.isNull(), entry).otherwise(
        concat(entry, table_header, transform("sheet_columns", build_column_row))
    )
    index_headers = (
        positioned_rows.select("file")
        .distinct()
        .select("file", inline(build_index_row(1, *map(lit, INDEX_CELLS))))
    )
    return positioned_rows.select(
        "file", sheet, "last_line", inline(sheet_rows)
    ).unionByName(index_headers, allowMissingColumns=True)


def workbook_cells(
    rows: DataFrame, volume_rows: int, regroup_layers: bool = False
) -> DataFrame:
    """Convert dictionary rows to workbook cells, with up to ``volume_rows`` index entries per workbook.

    If an entry has a sheet, its name cell gets a hyperlink to it. Otherwise its link formula would be
    broken, so it is written as plain text.

    A layer cell is merged with the empty cells of the same layer below it. With ``regroup_layers``, each contiguous
    run of a layer is merged into one labeled cell, regardless of which cells were populated.
    """
    is_index_sheet = col("sheet_no") == 1
    has_sheet = col("own_sheet").isNotNull()
    is_name_cell = is_index_sheet & (col("pos") == _NAME_COLUMN)
    is_link_allowed = has_sheet & (
        is_name_cell | (~is_index_sheet & (col("row_no") == 1) & (col("pos") > 1))
    )
    return (
        _sheet_lines(
            _with_layer_ranges(
                _assign_workbook_positions(rows, volume_rows), regroup_layers
            )
        )
        .select("*", posexplode("values").alias("pos", "value"))
        .select(
            "file",
            "sheet_no",
            "sheet",
            "row_no",
            char(col("pos") + ord("A")).alias("column"),
            coalesce("value", when(is_name_cell & has_sheet, "")).alias("value"),
            (is_link_allowed & col("value").rlike(_INTERNAL_LINK_PATTERN)).alias(
                "is_formula"
            ),
            when(is_name_cell, concat(lit("'"), "own_sheet", lit("'!A1"))).alias(
                "link"
            ),
            when(
                is_index_sheet & (col("pos") == _LAYER_COLUMN), col("last_line")
            ).alias("merged_to"),
        )
    )


def index_rows(
    sheet_rows: DataFrame, workbook_key: str, index_sheet: str = INDEX_SHEET
) -> DataFrame:
    """Extract index entries and join each to its table's sheet. The ``workbook_key`` column identifies the file.

    Sheets are matched by serial number, falling back to the target of the name cell's hyperlink or formula.
    Matching is case-insensitive, as in spreadsheet applications. A file that is unreadable or has no
    index sheet yields a single row with ``row_no`` 0 and the error in ``problem``.
    """
    sheet_rows = materialize(sheet_rows)
    sheet = col("sheet")
    row_no = col("row_no")
    passthrough_cols = sheet_rows.drop(
        "sheet", "row_no", "cells", "links", "problem"
    ).columns

    def extract_cells(names: Sequence[str]) -> list[Column]:
        return [
            try_element_at("cells", lit(index)).alias(name)
            for index, name in enumerate(names)
        ]

    column_fields = extract_cells(SHEET_CELLS)
    column_struct = when(
        (row_no >= _FIRST_COLUMN_ROW) & coalesce(*column_fields).isNotNull(),
        struct(*column_fields),
    )
    column_list = array_compact(
        collect_sorted("row_no", column_struct.alias("column"))["column"]
    )
    sheets = sheet_rows.groupBy(workbook_key, lower(sheet).alias("wanted")).agg(
        column_list.alias("listed")
    )

    is_entry = (
        (sheet == index_sheet)
        & (row_no >= FIRST_ROW)
        & (array_min(map_keys("cells")) < len(INDEX_CELLS))
    )
    link = col("links")[_NAME_COLUMN].alias("link_location")
    entries = sheet_rows.filter(is_entry).select(
        *passthrough_cols, row_no, *extract_cells(INDEX_CELLS), link
    )
    sheet_names = (
        col("serial_number"),
        *map(
            target_sheet, (col("link_location"), extract_link_target(col("name_cell")))
        ),
    )
    candidates = entries.select(
        workbook_key,
        row_no,
        posexplode(array(*map(lower, sheet_names))).alias("choice", "wanted"),
    )
    matched_sheets = (
        balanced_join(candidates, sheets, [workbook_key, "wanted"])
        .groupBy(workbook_key, row_no)
        .agg(min_by("listed", "choice").alias("sheet_columns"))
    )
    error = coalesce(
        F.max("problem"),
        when(count_if(sheet == index_sheet) == 0, f"no sheet {index_sheet}"),
    )
    errors = (
        sheet_rows.filter(row_no == 0)
        .groupBy(*passthrough_cols, row_no)
        .agg(error.alias("problem"))
    )
    return entries.join(matched_sheets, [workbook_key, "row_no"], "left").unionByName(
        errors.dropna(subset="problem"), allowMissingColumns=True
    )


def with_volume(files: DataFrame, site_id: int | None = None) -> DataFrame:
    """Add the ``site_id``, ``book`` and row offset (``earlier_rows``) parsed from each file's ``path``.

    A file that does not follow the naming convention is treated as a separate book under the given ``site_id``.
    """
    site, book, row_offset = (
        empty_to_null(regexp_extract("path", _FILE_NAME_PATTERN, group))
        for group in (1, 2, 3)
    )
    return files.withColumns(
        {
            "site_id": coalesce(site.try_cast("bigint"), lit(site_id)),
            "book": coalesce(try_url_decode(book), "path"),
            "earlier_rows": zeroifnull(row_offset.try_cast("bigint")),
        }
    )


def book_rows(volumes: DataFrame) -> DataFrame:
    """Convert :func:`index_rows` output to ``dictionary_rows``. Requires the columns added by :func:`with_volume`."""
    row_no = (col("row_no") + col("earlier_rows")).alias("row_no")
    return volumes.select(
        "site_id", "book", row_no, *INDEX_CELLS, "link_location", "sheet_columns"
    )
