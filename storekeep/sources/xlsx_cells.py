"""Read the cells of .xlsx workbooks into a DataFrame.

A workbook is a zip archive of XML parts, which a task parses one sheet at a time. The parser emits raw cell, string,
style and range records, and Spark resolves the references between them.
"""

import io
import lzma
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    exists,
    explode,
    first,
    flatten,
    get,
    lit,
    map_from_entries,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storekeep.operators.skew import balanced_join
from storekeep.sources.listing import list_files, open_filesystem
from storekeep.workspace import write_through

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``key`` is the id that cells or styles use to reference a string, style, number format or shared formula.
_RECORD_SCHEMA = """
    position bigint, kind string, sheet string, row_no bigint, column int, last_row bigint, last_column int,
    key string, text string, type string, style string, formula string, from_1904 boolean"""
_WORKBOOK_KEY = "_book"

# Built-in number format ids for dates, including the East Asian formats.
_DATE_FORMAT_IDS = {
    14,
    15,
    16,
    17,
    22,
    27,
    28,
    29,
    30,
    31,
    36,
    50,
    51,
    52,
    53,
    54,
    57,
    58,
}
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
)
_READ_ERRORS = (*_ARCHIVE_ERRORS, ElementTree.ParseError, LookupError, ValueError)
# Per-sheet row and column limits of the .xlsx format.
_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_FILES_PER_TASK = 32
_RECORDS_PER_BATCH = 10_000


def read_workbook_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each .xlsx file under a directory. Spark's own reader skips empty files."""
    filesystem, root = open_filesystem(spark, source_dir)

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        return pa.array(
            (filesystem.open_input_file(f"{root}/{path}").read() for path in paths),
            pa.binary(),
        )

    # Skip the ~$... lock files that spreadsheet applications create next to open workbooks.
    paths = list_files(spark, source_dir).where(
        col("path").rlike(r"(\A|/)[^~./][^/]*\.xlsx\z")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, paths.count() // _FILES_PER_TASK
    )
    return paths.repartition(num_partitions, "path").select(
        "path", read_content("path").alias("content")
    )


def read_sheet_rows(workbooks: DataFrame) -> DataFrame:
    """Expand ``content``, the bytes of an .xlsx file, into one row per non-empty row of each sheet.

    ``cells`` and ``links`` are keyed by 0-based column index. A cell value is text, a formula prefixed with '=', a
    yyyy-MM-dd date, or a number as stored. Empty cells and all but the first cell of a merged range are omitted. Each
    sheet also gets a row 0. An unreadable file yields a single row with the error message in ``problem``.
    """
    metadata_cols = workbooks.drop("content").columns
    kind = col("kind")
    keyed_df = workbooks.select(monotonically_increasing_id().alias(_WORKBOOK_KEY), "*")
    records = write_through(
        _parse_workbooks(
            keyed_df.select(
                _WORKBOOK_KEY,
                struct(_WORKBOOK_KEY, *metadata_cols).alias("file"),
                "content",
            )
        )
    )
    cells = write_through(_resolve_cell_values(records))
    parse_errors = records.where(kind == "problem").select(
        _WORKBOOK_KEY, "file", "position", col("text").alias("problem")
    )
    workbook_errors = (
        parse_errors.unionByName(
            cells.dropna(subset="problem").select(*parse_errors.columns)
        )
        .groupBy(_WORKBOOK_KEY)
        .agg(
            first("file").alias("file"), min_by("problem", "position").alias("problem")
        )
    )
    sheets = records.where(kind == "sheet").select(_WORKBOOK_KEY, "file", "sheet")
    sheet_rows = _assemble_rows(
        cells, records.where(kind.isin("merge", "link"))
    ).unionByName(sheets, allowMissingColumns=True)
    return (
        balanced_join(
            sheet_rows,
            workbook_errors.select(_WORKBOOK_KEY),
            [_WORKBOOK_KEY],
            "left_anti",
        )
        .unionByName(workbook_errors, allowMissingColumns=True)
        .fillna({"row_no": 0})
        .select("file.*", "sheet", "row_no", "cells", "links", "problem")
        .drop(_WORKBOOK_KEY)
    )


def _parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Expand ``content`` into raw records. A corrupt file's records end with a ``problem`` record."""
    metadata_schema = workbooks.drop("content").schema
    record_schema = StructType.fromDDL(_RECORD_SCHEMA)
    metadata_cols = metadata_schema.names
    arrow_schema = to_arrow_schema(record_schema)

    def parse_file(content: bytes) -> Iterator[dict]:
        try:
            yield from _WorkbookParser(content).records()
        except _READ_ERRORS as error:
            yield {"kind": "problem", "text": f"{type(error).__name__}: {error}"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                records = (
                    record | {"position": n}
                    for n, record in enumerate(parse_file(content.as_py() or b""))
                )
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    parsed = pa.RecordBatch.from_pylist(chunk, arrow_schema)
                    metadata = batch.select(metadata_cols).take([index] * len(chunk))
                    yield pa.record_batch(
                        [*metadata.columns, *parsed.columns],
                        names=[*metadata_cols, *arrow_schema.names],
                    )

    return workbooks.mapInArrow(
        parse_batches, StructType([*metadata_schema, *record_schema])
    )


def _find_date_styles(records: DataFrame) -> DataFrame:
    """Return each date-formatted ``style``, with ``from_1904`` set if its workbook uses the 1904 date system."""
    styles = records.where("kind = 'style'").select(
        _WORKBOOK_KEY, col("key").alias("style"), "text", "from_1904"
    )
    format_codes = (
        records.where("kind = 'format'")
        .groupBy(_WORKBOOK_KEY, "key")
        .agg(max_by("text", "position"))
    )
    is_custom_date = regexp_replace("code", r'"[^"]*"|\[[^\]]*\]|[\\_*].', "").rlike(
        "(?i)[yd]"
    )
    return (
        balanced_join(
            styles,
            format_codes.toDF(_WORKBOOK_KEY, "text", "code"),
            [_WORKBOOK_KEY, "text"],
            "left",
        )
        .where(
            coalesce(
                is_custom_date, col("text").try_cast("int").isin(*_DATE_FORMAT_IDS)
            )
        )
        .select(_WORKBOOK_KEY, "style", "from_1904")
    )


def _resolve_cell_values(records: DataFrame) -> DataFrame:
    """Return each cell with its resolved ``text``, or with an error in ``problem`` if it cannot be resolved."""
    cells = records.where("kind = 'cell'").drop("from_1904")
    formula_keys = [_WORKBOOK_KEY, "sheet", "key"]
    formulas = (
        cells.dropna(subset=["key", "formula"])
        .groupBy(*formula_keys)
        .agg(max_by("formula", "position"))
    )
    strings = records.where("kind = 'string'").select(
        _WORKBOOK_KEY, col("key").try_cast("bigint"), "text"
    )
    raw_value = col("text")
    cell_type = col("type")
    from_1904 = col("from_1904")
    cells = balanced_join(
        cells, formulas.toDF(*formula_keys, "shared_formula"), formula_keys, "left"
    )
    cells = cells.withColumn(
        "string_no", when(cell_type == "s", raw_value.try_cast("bigint"))
    )
    cells = balanced_join(
        cells,
        strings.toDF(_WORKBOOK_KEY, "string_no", "string"),
        [_WORKBOOK_KEY, "string_no"],
        "left",
    )
    cells = balanced_join(
        cells, _find_date_styles(records), [_WORKBOOK_KEY, "style"], "left"
    )

    formula = coalesce("formula", "shared_formula")
    number = raw_value.try_cast("double")
    is_string = (cell_type == "s") & (raw_value != "")
    is_date = (cell_type == "n") & (raw_value != "") & from_1904.isNotNull()
    # The 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        when(from_1904, date(1904, 1, 1))
        .when(number < 60, date(1899, 12, 31))
        .otherwise(date(1899, 12, 30))
    )
    text = (
        when(formula.isNotNull(), concat(lit("="), formula))
        .when(is_string, col("string"))
        .when(
            is_date & (number >= 1) & (number < 2_957_004),
            date_add(epoch, number.cast("int")).cast("string"),
        )
        .when(cell_type == "d", substring(raw_value, 1, 10))
        .otherwise(raw_value)
    )
    error_prefix = when(
        is_string & col("string").isNull(), "IndexError: no shared string "
    )
    error_message = concat(
        error_prefix.when(is_date & number.isNull(), "ValueError: no date in "),
        raw_value,
    )
    id_cols = (_WORKBOOK_KEY, "file", "kind", "position", "sheet", "row_no", "column")
    return cells.select(
        *id_cols,
        text.alias("text"),
        when(formula.isNull(), error_message).alias("problem"),
    )


def _assemble_rows(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Build the ``cells`` and ``links`` maps for each sheet row, excluding cells hidden by a merged range."""
    kind, top = col("kind"), col("top")
    ranges_by_row = (
        ranges.withColumnRenamed("row_no", "top")
        .where("top <= last_row AND column <= last_column")
        .withColumn("row_no", explode(sequence(top, "last_row")))
        .withColumn(
            "column",
            col("column") + ((kind == "merge") & (col("row_no") == top)).cast("int"),
        )
    )
    entry = struct("column", "position", "text", "last_column")
    list_aggs = [
        collect_list(when(kind == name, entry)).alias(f"{name}s")
        for name in ("cell", "merge", "link")
    ]

    def is_visible(cell: Column) -> Column:
        return ~exists(
            "merges",
            lambda merge: cell["column"].between(merge["column"], merge["last_column"]),
        )

    def expand_link(link: Column) -> Column:
        return transform(
            sequence(link["column"], link["last_column"]),
            lambda i: link.withField("column", i),
        )

    def build_column_map(sorted_col: str) -> Column:
        deduplicated = F.filter(
            sorted_col,
            lambda x, i: ~x["column"].eqNullSafe(get(sorted_col, i + 1)["column"]),
        )
        return map_from_entries(
            transform(deduplicated, lambda x: struct(x["column"], x["text"]))
        )

    return (
        cells.where(col("text") != "")
        .unionByName(ranges_by_row, allowMissingColumns=True)
        .groupBy(_WORKBOOK_KEY, "sheet", "row_no")
        .agg(first("file").alias("file"), *list_aggs)
        .withColumn("cells", sort_array(F.filter("cells", is_visible)))
        .where(size("cells") > 0)
        .withColumn(
            "links",
            when(
                size("links") > 0, sort_array(flatten(transform("links", expand_link)))
            ),
        )
        .select(
            _WORKBOOK_KEY,
            "file",
            "sheet",
            "row_no",
            *(build_column_map(name).alias(name) for name in ("cells", "links")),
        )
    )


class _WorkbookParser:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._relations("")["officeDocument"]
        self._book, self._parts = self._xml(workbook_part), self._relations(
            workbook_part
        )

    def records(self) -> Iterator[dict]:
        sheets = {
            sheet.attrib["name"]: self._parts[sheet.attrib["id"]]
            for sheet in self._book.iter("sheet")
        }
        if not sheets:
            raise ValueError("the file has no sheets")
        for index, entry in enumerate(self._optional("sharedStrings").iter("si")):
            yield {"kind": "string", "key": str(index), "text": _extract_text(entry)}
        styles = self._optional("styles")
        from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in self._book.iter("workbookPr")
        )
        for entry in styles.iterfind("numFmts/numFmt"):
            yield {
                "kind": "format",
                "key": entry.get("numFmtId"),
                "text": entry.get("formatCode", ""),
            }
        for index, style in enumerate(styles.iterfind("cellXfs/xf")):
            yield {
                "kind": "style",
                "key": str(index),
                "text": style.get("numFmtId", "0"),
                "from_1904": from_1904,
            }
        for name, part in sheets.items():
            yield from (
                record | {"sheet": name} for record in _parse_sheet(self._xml(part))
            )

    def _xml(self, part: str) -> ElementTree.Element:
        """Parse an XML part and strip its namespaces, which differ between editions of the format."""
        root = ElementTree.fromstring(self._archive.read(part))
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        for sheet in root.iter("sheet"):
            sheet.attrib = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
        return root

    def _optional(self, part_type: str) -> ElementTree.Element:
        return (
            self._xml(self._parts[part_type])
            if part_type in self._parts
            else ElementTree.Element(part_type)
        )

    def _relations(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both id and type."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/")
            for relationship in self._xml(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
            for key in (
                relationship.attrib["Id"],
                posixpath.basename(relationship.attrib["Type"]),
            )
        }


def _parse_sheet(sheet: ElementTree.Element) -> Iterator[dict]:
    """Yield a sheet's records, inferring missing addresses sequentially and clipping ranges to the last used row."""
    yield {"kind": "sheet"}
    row_no = last_row = 0
    for row in sheet.iter("row"):
        row_no, column = int(row.get("r", row_no + 1)), -1
        for cell in row.iter("c"):
            row_no, column = (
                _parse_cell_address(cell.get("r"))
                if "r" in cell.attrib
                else _validate_cell_bounds(row_no, column + 1)
            )
            if len(cell):
                last_row = max(last_row, row_no)
                yield {
                    "kind": "cell",
                    "row_no": row_no,
                    "column": column,
                    **_stored(cell),
                }
    for merged_range in sheet.iter("mergeCell"):
        yield {"kind": "merge", **_parse_cell_range(merged_range, last_row)}
    for link in sheet.iterfind("hyperlinks/hyperlink[@location]"):
        yield {
            "kind": "link",
            "text": _unescape_text(link.get("location")),
            **_parse_cell_range(link, last_row),
        }


def _stored(cell: ElementTree.Element) -> dict:
    fields = {
        "type": cell.get("t", "n"),
        "style": cell.get("s", "0"),
        "text": _unescape_text(cell.findtext("v", "")),
    }
    if (inline_string := cell.find("is")) is not None:
        fields |= {"type": "inlineStr", "text": _extract_text(inline_string)}
    if (formula := cell.find("f")) is not None:
        fields |= {
            "key": formula.get("si"),
            "formula": formula.text and _unescape_text(formula.text),
        }
    return fields


def _extract_text(element: ElementTree.Element) -> str:
    """Concatenate a string element's text runs, excluding phonetic annotations."""
    return "".join(
        _unescape_text(run.text or "")
        for run in [*element.iterfind("t"), *element.iterfind("r/t")]
    )


def _unescape_text(text: str) -> str:
    """Decode ``_xHHHH_`` escapes, each of which represents one UTF-16 code unit."""
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Parse an address such as ``AB12`` into its row number and 0-based column index."""
    letters, column = address.rstrip("0123456789"), 0
    for letter in letters.replace("$", ""):
        column = 26 * column + int(letter, 36) - 9
    return _validate_cell_bounds(int(address.removeprefix(letters)), column - 1)


def _validate_cell_bounds(row_no: int, column: int) -> tuple[int, int]:
    if not (0 < row_no <= _MAX_ROWS and 0 <= column < _MAX_COLUMNS):
        raise ValueError("a cell lies outside the sheet")
    return row_no, column


def _parse_cell_range(element: ElementTree.Element, last_row: int) -> dict:
    corners = element.attrib["ref"].split(":")
    (top, left), (bottom, right) = _parse_cell_address(corners[0]), _parse_cell_address(
        corners[-1]
    )
    return {
        "row_no": top,
        "column": left,
        "last_row": min(bottom, last_row),
        "last_column": right,
    }
