"""Tests for workbook import and export. All workbooks, including the corrupt ones, are synthetic."""

import io
import random
import re
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest

from storekeep.operators.dictionary import with_table_name, normalize_entries
from storekeep.operators.workbooks import INDEX_CELLS
from storekeep.plans.dictionary import books
from storekeep.sources.tables import RAW_SCHEMAS, read_table
from storekeep.sources.xlsx_cells import read_sheet_rows
from tests.build import make_data_dir, make_df, read_output, collect_sorted

FORMULA = """=HYPERLINK("#'ods_1'!A1", "ods_a")"""

# Mimics a workbook saved by a spreadsheet application: shared strings, rich text, styled blank cells, reordered sheets.
SAVED_PARTS = {
    "_rels/.rels": '<Relationships><Relationship Id="w" Type="x/officeDocument" Target="xl/book.xml"/></Relationships>',
    "xl/book.xml": """<workbook xmlns:r="urn:r"><sheets><sheet r:id="a" name="ODS_1" sheetId="1"/>
        <sheet name="目录" sheetId="7" r:id="b"/><sheet name="R&amp;D's" sheetId="2" r:id="c"/></sheets></workbook>""",
    "xl/_rels/book.xml.rels": """<Relationships><Relationship Id="a" Type="x/worksheet" Target="a.xml"/>
        <Relationship Target="/xl/b.xml" Type="x/worksheet" Id="b"/>
        <Relationship Id="c" Type="x/worksheet" Target="../c.xml"/><Relationship Id="d" Type="x/styles" Target="d.xml"/>
        <Relationship Id="e" Type="x/sharedStrings" Target="e.xml"/></Relationships>""",
    "xl/d.xml": """<styleSheet><numFmts><numFmt numFmtId="164" formatCode="yyyy/mm/dd"/>
        <numFmt numFmtId="165" formatCode='[Red]0.0" days"'/></numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    "xl/e.xml": """<sst><si><t>ods_1</t></si><si><t/></si>
        <si><r><rPr><b/></rPr><t>a</t></r><r><t xml:space="preserve"> &lt;b</t></r><rPh><t>no</t></rPh></si></sst>""",
    "xl/a.xml": """<worksheet><sheetData><row r="1"><c r="B1" t="s"><v>0</v></c></row>
        <row r="4"><c r="A4" t="s"><v>2</v></c><c r="B4" s="3"/><c r="C4" t="s"><v>1</v></c></row>
        <row r="5"><c r="A5" s="3"/><c r="D5"><v>1</v></c></row></sheetData></worksheet>""",
    "xl/b.xml": f"""<worksheet><cols><col min="1"/></cols><sheetData><row r="1"><c r="A1" t="s"><v>2</v></c></row>
        <row><c t="s"><v>0</v></c><c s="1"><v>45351</v></c>
            <c t="inlineStr"><is><t>_x000D__x005F_x0041_</t></is></c></row>
        <row><c s="2"><v>45352.5</v></c><c><v>1</v></c><c r="E3" t="str"><f>{FORMULA[1:]}</f><v>ods_a</v></c></row>
        <row r="8"><c r="R8"><v>1</v></c></row>
        <row r="9"><c r="A9" s="3"><v>12.50</v></c><c r="E9" t="s"><v>2</v></c><c r="AA9"><v>1</v></c></row>
        <row><c r="E10" t="s"><v>2</v></c></row></sheetData><mergeCells><mergeCell ref="B2:B3"/></mergeCells>
        <hyperlinks><hyperlink ref="E9" location="'R&amp;D''s'!A1"/><hyperlink ref="E10" location="gone!A1"/>
        </hyperlinks></worksheet>""",
    "c.xml": "<worksheet><sheetData/></worksheet>",
}
COMPARED_COLUMNS = (
    "row_no",
    "serial_number",
    "layer",
    "category",
    "name_cell",
    "link_location",
    "sheet_columns",
)
SAVED_ROWS = [
    (2, "ods_1", "2024-02-29", "\r_x0041_", None, None, [("a <b", None, None)]),
    (3, "2024-03-01", None, None, FORMULA, None, [("a <b", None, None)]),
    (9, "12.50", None, None, "a <b", "'R&D''s'!A1", []),
    (10, None, None, None, "a <b", "gone!A1", None),
]


def zipped(parts: dict[str, str]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def add_namespace_prefixes(xml: str) -> str:
    return re.sub(r"\A<x:\w+", r'\g<0> xmlns:x="urn:x"', re.sub("<(/?)", r"<\1x:", xml))


def test_import_reads_xml_variants_and_quarantines_unreadable_uploads(
    spark, tmp_path, out_dir
):
    contents = [
        zipped(SAVED_PARTS),
        zipped(
            {name: add_namespace_prefixes(xml) for name, xml in SAVED_PARTS.items()}
        ),
        zipped(SAVED_PARTS | {"xl/b.xml": SAVED_PARTS["c.xml"]}),
        None,
        b"serial,layer",
        zipped(SAVED_PARTS)[:-40],
        zipped({name: xml for name, xml in SAVED_PARTS.items() if name != "c.xml"}),
        zipped(
            {name: xml.replace("目录", "Sheet1") for name, xml in SAVED_PARTS.items()}
        ),
    ]
    uploads_df = make_df(
        spark,
        RAW_SCHEMAS["dictionary_workbooks"],
        [(n, 7, None, None, c) for n, c in enumerate(contents)],
    )
    uploads_df.write.parquet(f"{tmp_path}/dictionary_workbooks.parquet")
    imported_df = books.dictionary_workbook_import(
        spark, str(tmp_path), out_dir=out_dir
    )
    assert collect_sorted(
        imported_df.filter("readable"), "workbook_id", *COMPARED_COLUMNS
    ) == [(n, *row) for n in (0, 1) for row in SAVED_ROWS]
    assert collect_sorted(imported_df.filter("NOT readable")) == [
        (n, 0, 7, False, *[None] * 19) for n in range(3, 8)
    ]
    assert (
        dict(
            collect_sorted(
                read_output(spark, out_dir, "unreadable_workbooks"),
                "workbook_id",
                "problem",
            )
        )[7]
        == "no sheet 目录"
    )


def test_references_are_resolved_per_workbook_with_spark_joins(spark, capsys):
    sheet_xml = """<worksheet><sheetData><row><c><f si="0">1+1</f></c><c><f si="0"/><v>2</v></c><c s="1"><v>59</v></c>
        <c t="s"><v>0</v></c><c><v>7</v></c></row></sheetData><mergeCell ref="D1:E1048576"/><hyperlinks>
        <hyperlink ref="A1:B1" location="old"/><hyperlink ref="B1" location="new"/></hyperlinks></worksheet>"""
    base_parts = SAVED_PARTS | {"c.xml": sheet_xml}
    date1904_xml = base_parts["xl/book.xml"].replace(
        "<sheets>", '<workbookPr date1904="1"/><sheets>'
    )
    date1904_parts = base_parts | {
        "xl/book.xml": date1904_xml,
        "xl/e.xml": base_parts["xl/e.xml"].replace("ods_1", "other"),
    }
    contents = map(
        zipped, [base_parts, date1904_parts, base_parts | {"xl/e.xml": "<sst/>"}]
    )
    sheet_rows_df = read_sheet_rows(
        make_df(spark, "n int, content binary", list(enumerate(contents)))
    )
    rows = sheet_rows_df.collect()
    expected_links = {0: "old", 1: "new"}
    assert {
        row.n: (row.cells, row.links)
        for row in rows
        if row.sheet == "R&D's" and row.row_no
    } == {
        0: ({0: "=1+1", 1: "=1+1", 2: "1900-02-28", 3: "ods_1"}, expected_links),
        1: ({0: "=1+1", 1: "=1+1", 2: "1904-02-29", 3: "other"}, expected_links),
    }
    assert [(row.row_no, row.problem.split(":")[0]) for row in rows if row.n == 2] == [
        (0, "IndexError")
    ]
    sheet_rows_df.explain()
    assert "Join" in capsys.readouterr().out


def test_fuzzed_workbooks_are_parsed_or_flagged_without_failing_the_batch(spark):
    rng = random.Random(0)
    files = [zipped(SAVED_PARTS)]
    fuzz_values = [
        "AAAAAAAA2",
        "A" + "9" * 30,
        "9" * 30,
        "-1",
        "",
        "A0",
        "A1:ZZZZZZZ9",
        "1e999",
        "nan",
        "é1",
        "$",
    ]
    for name, xml in SAVED_PARTS.items():
        for match in re.finditer(r'(?<==")[^"]*|(?<=<v>)[^<]*', xml):
            for replacement in (fuzz_values[0], *rng.sample(fuzz_values, 2)):
                files.append(
                    zipped(
                        SAVED_PARTS
                        | {
                            name: xml[: match.start()]
                            + replacement
                            + xml[match.end() :]
                        }
                    )
                )
    for offset in rng.sample(range(len(files[0])), 1000):
        files.append(files[0][:offset] + rng.randbytes(1) + files[0][offset + 1 :])
    sheet_rows_df = read_sheet_rows(
        make_df(spark, "n int, content binary", enumerate(files))
    )
    outcomes = collect_sorted(
        sheet_rows_df.selectExpr("n", "problem IS NULL").distinct()
    )
    assert [n for n, _ in outcomes] == list(range(len(files))) and outcomes[0] == (
        0,
        True,
    )


def test_folder_import_derives_site_and_book_from_filename(spark, tmp_path, out_dir):
    files = {
        "7_manual": zipped(SAVED_PARTS),
        "~$7_manual": b"lock",
        "dictionary": zipped(SAVED_PARTS),
        "8_manual": b"",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    imported_df = books.import_workbook_folder(
        spark, folder=str(tmp_path), site_id=9, out_dir=out_dir
    )
    expected = [
        (*book_key, *row)
        for book_key in [(7, "manual"), (9, "dictionary.xlsx")]
        for row in SAVED_ROWS
    ]
    assert collect_sorted(imported_df, "site_id", "book", *COMPARED_COLUMNS) == expected
    assert collect_sorted(
        read_output(spark, out_dir, "unreadable_workbooks"), "path"
    ) == [("8_manual.xlsx",)]


def read_exported_parts(out_dir: str) -> dict[str, dict]:
    parts_by_file = {}
    for path in Path(out_dir).rglob("*.xlsx"):
        with zipfile.ZipFile(path) as archive:
            parts_by_file[path.name] = {
                name: ElementTree.fromstring(archive.read(name))
                for name in archive.namelist()
            }
    return parts_by_file


def sheet_names(parts: dict) -> list[str]:
    return [
        sheet.get("name") for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    ]


def test_export_splits_book_into_valid_volumes_with_only_hyperlink_formulas(
    spark, tmp_path, out_dir
):
    remarks = [
        "=cmd|' /C calc'!A0",
        "_x0041_ _x0041\x00 <&amp;>\r\n\x0b",
        " \N{PACKAGE} ",
    ]
    base_row = {
        "site_id": 1,
        "book": "script",
        "serial_number": "ods_1",
        "name_cell": FORMULA,
        "sheet_columns": [],
    }
    rows = [
        base_row | {"row_no": row_no, "remark": remark}
        for row_no, remark in enumerate(remarks, 2)
    ]
    round_trip_df = books.dictionary_workbook_export(
        spark,
        make_data_dir(tmp_path, dictionary_rows=rows),
        volume_rows=2,
        out_dir=out_dir,
    )
    assert collect_sorted(round_trip_df, "row_no", "remark") == list(
        enumerate(remarks, 2)
    )

    parts_by_file = read_exported_parts(out_dir)
    for parts in parts_by_file.values():
        assert all(
            f"xl/{relationship.get('Target')}" in parts
            for relationship in parts["xl/_rels/workbook.xml.rels"]
        )
        assert all(
            f.text.startswith("HYPERLINK")
            for part in parts.values()
            for f in part.iterfind(".//{*}f")
        )
    assert {name: sheet_names(parts) for name, parts in parts_by_file.items()} == {
        "1_script_0.xlsx": ["目录", "row 2", "row 3"],
        "1_script_2.xlsx": ["目录", "ods_1"],
    }


@pytest.mark.parametrize(
    ("regroup", "first_ranges", "second_ranges", "shown"),
    [
        (
            False,
            ["B2:B5"],
            [],
            {2: "ods", 6: "dwd", 7: "dwd", 8: "dwd", 9: "ods", 11: "dim"},
        ),
        (
            True,
            ["B2:B5", "B6:B7"],
            ["B2:B3"],
            {2: "ods", 6: "dwd", 8: "dwd", 9: "ods", 11: "dim", 12: "dim"},
        ),
    ],
)
def test_export_merges_layer_cells_and_preserves_entry_layers(
    spark, tmp_path, out_dir, regroup, first_ranges, second_ranges, shown
):
    # Row 4 is missing, row 8 has a manual layer override, row 10 has no serial number, and row 12 starts a new volume.
    serial_prefixes = {
        2: "ods",
        3: "ods",
        5: "ods",
        6: "dwd",
        7: "dwd",
        8: "tmp",
        9: "ods",
        11: "dim",
        12: "dim",
        13: "dim",
    }
    layer_cells = {2: "ods", 6: "dwd", 7: "dwd", 8: "dwd", 9: "ods", 11: "dim"}
    rows = [
        {
            "site_id": 1,
            "book": "script",
            "row_no": n,
            "name_cell": f"t{n}",
            "layer": layer_cells.get(n),
            "sheet_columns": [],
        }
        | {"serial_number": serial_prefixes.get(n) and f"{serial_prefixes[n]}_{n}"}
        for n in [*serial_prefixes, 10]
    ]
    data_dir = make_data_dir(tmp_path, dictionary_rows=rows)
    round_trip_df = books.dictionary_workbook_export(
        spark, data_dir, volume_rows=10, regroup_layers=regroup, out_dir=out_dir
    )
    assert (
        dict(collect_sorted(round_trip_df.dropna(subset="layer"), "row_no", "layer"))
        == shown
    )
    source_df = read_table(spark, data_dir, "dictionary_rows")
    before, after = (
        collect_sorted(normalize_entries(df), "row_no", "layer")
        for df in (source_df, round_trip_df)
    )
    assert before == after

    parts_by_file = read_exported_parts(out_dir)
    assert {
        name: sorted(
            merge.get("ref")
            for part in parts.values()
            for merge in part.iterfind(".//{*}mergeCell")
        )
        for name, parts in parts_by_file.items()
    } == {"1_script_0.xlsx": first_ranges, "1_script_10.xlsx": second_ranges}
    index_sheet = parts_by_file["1_script_0.xlsx"]["xl/worksheets/sheet1.xml"]
    assert [element.tag.split("}")[1] for element in index_sheet] == [
        "sheetData",
        "mergeCells",
        "hyperlinks",
    ]


def test_export_round_trips_entries_and_all_links_resolve_to_sheets(
    spark, tiny_dir, out_dir
):
    def collect_entries(df) -> dict:
        """Collect entries by key, normalizing '' to None because spreadsheets treat both as an empty cell."""
        value_columns = [name for name in INDEX_CELLS if name != "name_cell"]
        return {
            (row.site_id, row.book, row.row_no, row.table_name): (
                [row[name] or None for name in value_columns],
                row.sheet_columns
                and [
                    tuple(cell or None for cell in sheet_row)
                    for sheet_row in row.sheet_columns
                    if any(sheet_row)
                ],
            )
            for row in with_table_name(df).dropna(subset="table_name").collect()
        }

    round_trip_df = books.dictionary_workbook_export(spark, tiny_dir, out_dir=out_dir)
    assert collect_entries(round_trip_df) == collect_entries(
        read_table(spark, tiny_dir, "dictionary_rows")
    )
    for parts in read_exported_parts(out_dir).values():
        link_candidates = [
            element.get("location") or element.text
            for part in parts.values()
            for element in part.iter()
        ]
        linked_sheets = {
            match[1]
            for candidate in link_candidates
            if candidate
            and (match := re.match(r"""(?:HYPERLINK\("#)?'(.*)'!""", candidate))
        }
        assert linked_sheets | {"目录"} == set(sheet_names(parts))
