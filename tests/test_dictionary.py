import re

from storekeep.operators.dictionary import CURATED_CELLS, book_entries
from storekeep.plans.dictionary import books
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table
from tests.build import make_data_dir, read_output, collect_sorted


def test_new_tables_are_appended_to_their_layer_with_sheet_links(
    spark, tmp_path, out_dir
):
    existing_entries = [
        (2, "ods_1", "ods_b"),
        (5, "ods_2", "ods_a"),
        (9, "dm_3", "dm_gone"),
    ]
    live_tables = ["ods_a", "ods_b", "ods_d", "ods_C", "dwd_a", "x"]
    data_dir = make_data_dir(
        tmp_path,
        dictionary_rows=[
            (1, "script", row_no, serial, None, None, None, name)
            for row_no, serial, name in existing_entries
        ],
        catalog_tables=[
            (n, 1, "hive", "dw", name) for n, name in enumerate(live_tables)
        ],
        catalog_columns=[
            (2, 1, "second", "int", "int"),
            (2, 0, "first", "int", "int", None, None, "1st"),
        ],
    )
    row_positions = collect_sorted(
        books.dictionary_maintain(spark, data_dir, out_dir=out_dir),
        "new_row_no",
        "table_name",
    )
    assert row_positions == list(
        enumerate(["ods_b", "ods_a", "ods_C", "ods_d", "dm_gone", "dwd_a", "x"], 2)
    )

    entries = {
        row.table_name: row
        for row in read_output(spark, out_dir, "dictionary").collect()
    }
    new_entry = entries["ods_d"]
    assert (
        re.fullmatch("ods_[0-9a-f]{8}", new_entry.serial_number)
        and new_entry.link_location == f"'{new_entry.serial_number}'!A1"
    )
    assert (
        new_entry.name_cell
        == f"""=HYPERLINK("#'{new_entry.serial_number}'!A1", "ods_d")"""
        and "!E5" in new_entry.back_link
    )
    assert new_entry.sheet_columns == [("first", "int", "1st"), ("second", "int", None)]
    assert entries["ods_C"].name_cell == "ods_C"


def test_dictionary_maintain_is_idempotent(spark, hostile_dir, out_dir):
    books.dictionary_maintain(spark, hostile_dir, out_dir=out_dir)
    first_run_df = read_output(spark, out_dir, "dictionary")
    rerun_df = books.dictionary_maintain(
        spark, hostile_dir, book_dir=f"{out_dir}/dictionary", out_dir=out_dir
    )
    assert rerun_df.filter("is_new").isEmpty()
    assert collect_sorted(
        read_output(spark, out_dir, "dictionary").drop("is_new")
    ) == collect_sorted(first_run_df.drop("is_new"))

    preserved_columns = ["serial_number", "name_cell", *CURATED_CELLS]
    original_df = book_entries(
        read_table(spark, hostile_dir, "dictionary_rows"), "script", *preserved_columns
    ).drop("row_no")
    assert collect_sorted(
        first_run_df.filter("NOT is_new"), *original_df.columns
    ) == collect_sorted(original_df)


def test_dictionary_merge_preserves_sheets_and_is_idempotent(
    spark, hostile_dir, out_dir
):
    merged_df = books.dictionary_merge(spark, hostile_dir, out_dir=out_dir)
    rerun_df = books.dictionary_merge(
        spark, hostile_dir, book_dir=f"{out_dir}/merged_dictionary", out_dir=out_dir
    )
    assert collect_sorted(rerun_df) == collect_sorted(merged_df)
    script_df = read_table(spark, hostile_dir, "dictionary_rows").filter(
        "book = 'script'"
    )
    compared_columns = ("site_id", "row_no", "sheet_columns")
    assert collect_sorted(
        read_output(spark, out_dir, "merged_dictionary"), *compared_columns
    ) == collect_sorted(script_df, *compared_columns)
    uncurated_df = merged_df.filter("NOT matched AND table_name IS NOT NULL")
    assert collect_sorted(
        read_output(spark, out_dir, "uncurated_entries")
    ) == collect_sorted(uncurated_df, "site_id", "row_no", "table_name")


def test_initial_workbook_has_one_sheet_per_allowed_table(spark, tmp_path, out_dir):
    data_dir = make_data_dir(
        tmp_path,
        catalog_tables=[(1, 1, "mysql", "front", "a"), (2, 1, "mysql", "front", "b")],
        catalog_columns=[
            (1, 2, "Été", "varchar", "varchar(9)"),
            (1, 1, "ID", "int", "int(11)"),
            (2, 1, "x", "int", "int"),
        ],
        name_lists=[(1, "mysql_allow", "a")] * 2,
    )
    books.dictionary_build_mysql(spark, data_dir, out_dir=out_dir)
    assert collect_sorted(
        read_output(spark, out_dir, "source_dictionary"),
        "table_name",
        "sheet_columns",
        "back_link",
    ) == [
        (
            "a",
            [("id", "int(11)", None), ("été", "varchar(9)", None)],
            """=HYPERLINK("#'目录'!E2", "Back")""",
        )
    ]


def test_serial_number_collisions_are_resolved(spark, tmp_path, out_dir):
    colliding_names = ["ods_t32142", "ods_t74990"]
    colliding_serial = "ods_1047f892"
    live_tables = [(site, name) for site in (1, 2) for name in colliding_names]
    data_dir = make_data_dir(
        tmp_path,
        dictionary_rows=[
            (2, "script", 2, colliding_serial, None, None, None, "ods_old")
        ],
        catalog_tables=[
            (n, site, "hive", "dw", name) for n, (site, name) in enumerate(live_tables)
        ],
    )
    books.dictionary_maintain(spark, data_dir, out_dir=out_dir)
    entries = read_output(spark, out_dir, "dictionary").collect()
    assert (
        len({(entry.site_id, entry.serial_number) for entry in entries})
        == len(entries)
        == 5
    )
    assert {
        entry.table_name for entry in entries if entry.serial_number == colliding_serial
    } == {colliding_names[0], "ods_old"}
    assert all(
        entry.serial_number in entry.name_cell for entry in entries if entry.is_new
    )


def test_maintain_source_dictionary_preserves_curated_cells_and_is_idempotent(
    spark, tmp_path, out_dir
):
    existing_entries = [("user", None), ("dim_gone", None), ("dim_served", "GP")]
    base_entry = {
        "site_id": 1,
        "book": "script",
        "table_comment": "stale",
        "principal": "ann",
        "layer": "ods",
    }
    live_tables = ["user", "dim_served", "dim_new", "ods_new", "not_allowed"]
    data_dir = make_data_dir(
        tmp_path,
        dictionary_rows=[
            base_entry
            | {
                "row_no": n,
                "serial_number": f"s{n}",
                "name_cell": name,
                "table_type": table_type,
            }
            for n, (name, table_type) in enumerate(existing_entries, 5)
        ],
        catalog_tables=[
            (n, 1, "mysql", "shop", name, "live") for n, name in enumerate(live_tables)
        ],
        catalog_columns=[(n, 1, "ID", "int", "int") for n in range(len(live_tables))],
        name_lists=[(1, "shop_allow", name) for name in live_tables[:-1]],
    )
    JobOutput(spark, out_dir).publish(
        "source_dictionary", read_table(spark, data_dir, "dictionary_rows")
    )
    options = {
        "book_dir": f"{out_dir}/source_dictionary",
        "schema": "shop",
        "allow_list": "shop_allow",
    }
    result_df = books.maintain_source_dictionary(
        spark, data_dir, out_dir=out_dir, **options
    )
    assert collect_sorted(
        result_df, "new_row_no", "table_name", "layer", "table_comment", "principal"
    ) == [
        (2, "user", "tmp", "live", "ann"),
        (3, "dim_gone", "dim", "stale", "ann"),
        (4, "dim_served", "dim", "stale", "ann"),
        (5, "dim_new", "dim", "live", None),
        (6, "ods_new", "ods", "live", None),
    ]
    first_run_df = read_output(spark, out_dir, "source_dictionary")
    assert collect_sorted(first_run_df.filter("NOT is_new"), "serial_number") == [
        ("s5",),
        ("s6",),
        ("s7",),
    ]
    books.maintain_source_dictionary(spark, data_dir, out_dir=out_dir, **options)
    assert collect_sorted(
        read_output(spark, out_dir, "source_dictionary").drop("is_new")
    ) == collect_sorted(first_run_df.drop("is_new"))
