"""Column expressions that parse and build the cells of a data dictionary's index sheet."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from storekeep.functions.text import (
    null_to_empty,
    empty_to_null,
    render_template,
    strip,
)

# Name of a workbook's index sheet (Chinese for "contents").
INDEX_SHEET = "目录"

# Hyperlink formulas: from an index row to the table's sheet, and from that sheet back to its name cell.
SHEET_LINK = """=HYPERLINK("#'{sheet}'!A1", "{table}")"""
INDEX_LINK = f"""=HYPERLINK("#'{INDEX_SHEET}'!E{{row}}", "Back")"""


def _is_hyperlink_formula(name_cell: Column) -> Column:
    return lower(name_cell).contains("hyperlink")


def cell_table_name(name_cell: Column) -> Column:
    """Extract the table name from a name cell: its text, or the lowercased label of its hyperlink formula.

    Returns null for a blank cell or a formula without a label.
    """
    label = translate(lower(get(split(name_cell, ",", 3), 1)), "\"')", "")
    return empty_to_null(
        strip(when(_is_hyperlink_formula(name_cell), label).otherwise(name_cell))
    )


def extract_serial_layer(serial_number: Column) -> Column:
    """Extract the layer prefix from a serial number such as ``ods_1f2e3d4c``."""
    return substring_index(serial_number, "_", 1)


def resolve_layer(layer: Column, serial_number: Column) -> Column:
    """Return a row's layer, falling back to its serial number prefix because merged cells leave most layers null."""
    return null_to_empty(coalesce(layer, extract_serial_layer(serial_number)))


def extract_linked_sheet(
    link_location: Column, name_cell: Column, serial_number: Column
) -> Column:
    """Return the name of the sheet a row links to, or '' if it has no link."""
    target = null_to_empty(
        coalesce(link_location, when(_is_hyperlink_formula(name_cell), serial_number))
    )
    sheet = substring_index(target, "!", 1)
    return when(sheet.contains("'"), sheet.substr(lit(2), length(sheet) - 2)).otherwise(
        sheet
    )


def split_names(cell: Column) -> Column:
    """Split a cell into distinct names on commas (ASCII or full-width) and newlines."""
    return array_distinct(array_remove(transform(split(cell, "[,，\n]"), strip), ""))


def generate_serial_number(
    layer: Column, table_name: Column, attempt: int = 0
) -> Column:
    """Generate ``<layer>_<8 hex digits>`` from a hash of the table name, so reruns produce the same serial number."""
    seed = concat(table_name, lit(f"\n{attempt}")) if attempt else table_name
    return concat(layer, lit("_"), substring(sha2(seed, 256), 1, 8))


def target_sheet(place: Column) -> Column:
    """Extract the sheet name from a cell reference such as ``#'it''s'!A1`` or ``plain!A1``, or '' if it has none."""
    sheet_name = regexp_extract(place, r"(?s)\A#?('(?:[^']|'')*+'|[^!]*)!", 1)
    return regexp_replace(sheet_name, r"\A'|'\z|'(')", "$1")


def extract_link_target(name_cell: Column) -> Column:
    """Extract the cell reference that a hyperlink formula points to, or '' for any other cell."""
    return regexp_extract(name_cell, r'(?i)\A=\s*HYPERLINK\s*\(\s*"(#[^"]*)"', 1)


def build_sheet_link(serial_number: Column, table_name: Column) -> Column:
    """Build a hyperlink formula that displays a table's name and links to its sheet."""
    return render_template(SHEET_LINK, sheet=serial_number, table=table_name)


def build_index_link(row_number: Column) -> Column:
    """Build a hyperlink formula from a table's sheet back to its index row."""
    return render_template(INDEX_LINK, row=row_number)
