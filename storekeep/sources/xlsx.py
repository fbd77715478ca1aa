"""Write a DataFrame of cells as .xlsx workbooks.

A workbook is a zip archive of XML parts. Column expressions build the parts, and tasks zip one workbook at a time.

Each input row is one cell: ``file``, ``sheet_no`` (1-based), ``sheet``, ``row_no``, ``column`` (letters), ``value``
(text, with a leading ``=`` for a formula), ``is_formula``, ``link`` (a location in the workbook) and ``merged_to``
(the last row of the cell's merged range, if any).
"""

import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from storekeep.functions.quoting import replace_each
from storekeep.functions.text import empty_to_null, render_template
from storekeep.operators.ordering import collect_sorted
from storekeep.sources.listing import open_filesystem

SHEET_KEY = ("file", "sheet_no", "sheet")

# The minimal set of parts that the Office Open XML standard requires for a workbook.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIP_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIPS_OPEN_TAG = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
)
_SPREADSHEET_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_WORKSHEET_TEMPLATE = f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{{rows}}</sheetData>{{merges}}{{links}}</worksheet>'
_WORKBOOK = "xl/workbook.xml"
_WORKBOOK_RELATIONS = "xl/_rels/workbook.xml.rels"

# Maps each manifest part to its (header, per-sheet entry template, footer).
_MANIFEST_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        f'<Override PartName="/{_WORKBOOK}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>',
        '<Override PartName="/xl/worksheets/sheet{no}.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>',
        "</Types>",
    ),
    "_rels/.rels": (
        f'{_RELATIONSHIPS_OPEN_TAG}<Relationship Id="rId1" Type="{_RELATIONSHIP_NAMESPACE}/officeDocument" Target="{_WORKBOOK}"/>',
        "",
        "</Relationships>",
    ),
    _WORKBOOK: (
        f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIP_NAMESPACE}"><sheets>',
        '<sheet name="{name}" sheetId="{no}" r:id="rId{no}"/>',
        '</sheets><calcPr fullCalcOnLoad="1"/></workbook>',
    ),
    _WORKBOOK_RELATIONS: (
        _RELATIONSHIPS_OPEN_TAG,
        f'<Relationship Id="rId{{no}}" Type="{_RELATIONSHIP_NAMESPACE}/worksheet" Target="worksheets/sheet{{no}}.xml"/>',
        "</Relationships>",
    ),
}

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}
# XML cannot represent these characters, so spreadsheets escape them as _xHHHH_.
_CONTROL_CHAR_ESCAPES = {
    chr(code): f"_x{code:04X}_"
    for code in (*range(32), 0xFFFE, 0xFFFF)
    if chr(code) not in "\t\n"
}


def _escape_xml(text: Column) -> Column:
    escaped = regexp_replace(
        replace_each(text, _XML_ENTITIES), r"_(?=x\p{XDigit}{4})", "_x005F_"
    )
    has_control_chars = text.rlike(r"[\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]")
    return when(
        has_control_chars, replace_each(escaped, _CONTROL_CHAR_ESCAPES)
    ).otherwise(escaped)


def _build_sheet_parts(cells: DataFrame) -> DataFrame:
    """Return one row per sheet, with a ``part`` struct holding its archive entry name and XML."""
    cell_ref = concat("column", col("row_no").cast("string"))
    value = col("value")
    formula_xml = render_template(
        '<c r="{at}" t="str"><f>{text}</f></c>',
        at=cell_ref,
        text=_escape_xml(substr(value, lit(2))),
    )
    inline_template = (
        '<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    )
    cell_xml = when(col("is_formula"), formula_xml).otherwise(
        render_template(inline_template, at=cell_ref, text=_escape_xml(value))
    )
    link_xml = render_template(
        '<hyperlink ref="{at}" location="{to}"/>',
        at=cell_ref,
        to=_escape_xml(col("link")),
    )
    row_xml = render_template(
        '<row r="{no}">{cells}</row>', no="row_no", cells=array_join("cells.xml", "")
    )
    merge_xml = render_template(
        '<mergeCell ref="{at}:{column}{last}"/>',
        at=cell_ref,
        column="column",
        last="merged_to",
    )
    range_cols = {
        "merges": when(col("merged_to").isNotNull(), merge_xml),
        "links": when(col("link").isNotNull(), link_xml),
    }
    range_aggs = [
        empty_to_null(concat_ws("", collect_list(name))).alias(name)
        for name in range_cols
    ]
    sheets = (
        cells.filter(value.isNotNull())
        .withColumns({"xml": cell_xml, **range_cols})
        .repartition("file")
        .groupBy(*SHEET_KEY, "row_no")
        .agg(
            collect_sorted(length("column"), "column", "xml").alias("cells"),
            *range_aggs,
        )
        .groupBy(*SHEET_KEY)
        .agg(collect_sorted("row_no", row_xml.alias("xml")).alias("rows"), *range_aggs)
    )
    merges = concat(lit("<mergeCells>"), "merges", lit("</mergeCells>"))
    hyperlinks = concat(lit("<hyperlinks>"), "links", lit("</hyperlinks>"))
    sheet_part = struct(
        render_template("xl/worksheets/sheet{no}.xml", no="sheet_no").alias("name"),
        render_template(
            _WORKSHEET_TEMPLATE,
            rows=array_join("rows.xml", ""),
            merges=merges,
            links=hyperlinks,
        ).alias("xml"),
    )
    return sheets.select(*SHEET_KEY, sheet_part.alias("part"))


def write_workbooks(cells: DataFrame, output_dir: str) -> None:
    """Write one workbook per ``file`` under ``output_dir``. The caller must keep each one small enough to open."""

    def build_manifest_part(
        name: str, header: str, template: str, footer: str
    ) -> Column:
        entries = transform(
            "sheets",
            lambda sheet: render_template(
                template, no=sheet["sheet_no"], name=sheet["name"]
            ),
        )
        return struct(
            lit(name).alias("name"),
            concat_ws("", lit(header), entries, lit(footer)).alias("xml"),
        )

    manifests = array(
        *(
            build_manifest_part(name, *fragments)
            for name, fragments in _MANIFEST_PARTS.items()
        )
    )
    sheets = collect_sorted("sheet_no", _escape_xml(col("sheet")).alias("name"), "part")
    workbooks = _build_sheet_parts(cells).groupBy("file").agg(sheets.alias("sheets"))
    _zip_parts(
        workbooks.select("file", concat(manifests, "sheets.part").alias("parts")),
        output_dir,
    )


def _zip_parts(workbooks: DataFrame, output_dir: str) -> None:
    filesystem, root = open_filesystem(workbooks.sparkSession, output_dir)
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, parts in zip(
                batch.column("file"), batch.column("parts"), strict=True
            ):
                # Write to a temporary file and rename it, so a retried or speculative task cannot corrupt the workbook.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as archive:
                        for part in parts.as_py():
                            archive.writestr(part["name"], part["xml"])
                filesystem.move(temp_path, f"{root}/{file}")
            yield batch.select(["file"])

    workbooks.mapInArrow(write_batches, "file string").write.format("noop").mode(
        "append"
    ).save()
