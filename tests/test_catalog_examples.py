"""Test the catalog jobs on small catalogs against hand-computed results."""

import json


def column(
    table_id,
    ordinal,
    name,
    comment=None,
    column_type="int(11)",
    not_null=None,
    default=None,
):
    return (
        table_id,
        ordinal,
        name,
        column_type.split("(")[0],
        column_type,
        not_null,
        default,
        comment,
    )


def test_source_columns_require_exact_match_in_site_allow_list(run_job):
    tables = [
        (1, 1, "mysql", "front", "T"),
        (2, 1, "mysql", "front", "t"),
        (3, 2, "mysql", "front", "T"),
    ]
    assert run_job(
        "mysql_column_catalog",
        catalog_tables=[*tables, (4, 1, "mysql", "other", "T")],
        catalog_columns=[
            column(1, 3, "Été", "x"),
            *(column(n, 1, "ÉTÉ") for n in range(1, 6)),
        ],
        name_lists=[
            (1, "mysql_allow", "T"),
            (1, "mysql_allow", "T"),
            (1, "mysql_allow", "t "),
            (2, "gp_allow", "T"),
        ],
    ) == [
        (1, "T", 1, "", "été", "int(11)", None),
        (1, "T", 3, "", "été", "int(11)", "x"),
    ]


def test_warehouse_rows_are_ordered_by_layer_table_and_ordinal(run_job):
    names = ["ODS_upper", "tmp_z", "approved", "ods_a", "ods_B"]
    assert run_job(
        "hive_column_catalog",
        *("site_id", "line_no", "layer", "layer_rank", "table_name", "integer_idx"),
        catalog_tables=[
            *((n, 1, "hive", "dw", name) for n, name in enumerate(names)),
            (9, 2, "hive", "dw", "dm"),
        ],
        catalog_columns=[column(3, 10, "later"), column(3, 2, "earlier")],
    ) == [
        (1, 1, "ods", 1, "ods_B", None),
        (1, 2, "ods", 1, "ods_a", 2),
        (1, 3, "ods", 1, "ods_a", 10),
        (1, 4, "app", 6, "approved", None),
        (1, 5, "tmp", 7, "tmp_z", None),
        (1, 6, "tmp", 8, "ODS_upper", None),
        (2, 1, "dm", 5, "dm", None),
    ]


SERVING_TABLE = {
    "catalog_tables": [(1, 1, "gp", "public", "t_1", "T")],
    "catalog_columns": [
        column(1, 0, "zeroth", "left out"),
        column(1, 1, "Id", "", "numeric(9)", True, "nextval('now')"),
        column(1, 2, "uncommented"),
        column(1, 5, "span", "When", "daterange", False, "known()"),
        column(1, 6, "note", "Text", "character varying(5)", None, "'NOW'"),
    ],
}


def test_serving_columns_require_comment_and_preserve_ordinal_gaps(run_job):
    assert run_job("gp_column_catalog", **SERVING_TABLE) == [
        (1, "t_1", 0, "T", "Id", "NUMBER(9)", ""),
        (1, "t_1", 4, "T", "span", "DATErange", "When"),
        (1, "t_1", 5, "T", "note", "VARCHAR(5)", "Text"),
    ]


def test_column_specification_omits_sequence_defaults_and_normalizes_now_defaults(
    run_job,
):
    output_columns = ("column_name", "column_type", "allow_null", "default_value")
    assert run_job("column_specification", *output_columns, **SERVING_TABLE) == [
        ("ID", "NUMBER(9)", "", ""),
        ("NOTE", "VARCHAR(5)", "Y", "'NOW'"),
        ("SPAN", "DATERANGE", "Y", "now"),
    ]


def test_watch_list_names_match_literally(run_job):
    watch_list = [
        (1, "count_watch", name) for name in ("t_1", "t_1", "t%", "T_1", None)
    ]
    assert run_job("table_description", name_lists=watch_list, **SERVING_TABLE) == [
        (1, "T_1", False, ""),
        (1, "t%", False, ""),
        (1, "t_1", True, "T"),
    ]


def test_nested_columns_are_ordered_and_exclude_system_columns(run_job):
    assert run_job(
        "nest_table_columns",
        catalog_tables=[(1, 1, "gp", "s", "t"), (2, 1, "gp", "s", "system_only")],
        catalog_columns=[
            column(1, 10, "a", "A"),
            column(1, 0, "z"),
            column(1, -1, "ctid"),
            column(2, -1, "ctid"),
        ],
    ) == [
        (
            1,
            1,
            "gp",
            "s",
            "t",
            "",
            [(0, "z", "int(11)", None), (10, "a", "int(11)", "A")],
        )
    ]


def test_table_stats_use_last_value_per_key_only_if_all_digits(run_job):
    properties = [
        [("numRows", "1"), ("numRows", "007"), ("rawDataSize", str(2**63 - 1))],
        [("numRows", "5"), ("numRows", None), ("rawDataSize", str(2**63))],
        [("numrows", "5"), ("rawDataSize", "-1")],
        [("numRows", " 5"), ("rawDataSize", "3")],
        None,
    ]
    tables = [
        (n, 1, "hive", "any", f"t{n}", None, params)
        for n, params in enumerate(properties)
    ]
    tables.append((9, 1, "gp", "s", "t"))
    stats = run_job(
        "metastore_table_stats",
        "table_id",
        "total_records",
        "total_size",
        catalog_tables=tables,
    )
    assert stats == [(0, 7, 2**63 - 1), (1, 0, 0), (2, 0, 0), (3, 0, 3), (4, 0, 0)]


def test_coverage_counts_whitespace_comments_but_not_empty_strings(run_job):
    assert run_job(
        "comment_coverage",
        catalog_tables=[
            (1, 1, "gp", "s", "ods_a", " "),
            (2, 1, "gp", "s", "x", ""),
            (3, 1, "hive", "s", "ods_a"),
        ],
        catalog_columns=[
            column(1, 0, "a", " "),
            column(1, 1, "b", ""),
            column(1, -1, "c", "x"),
            column(9, 1, "d", "x"),
        ],
    ) == [
        (1, "ALL", "ALL", 3, 1, 2, 1, 0.5),
        (1, "gp", "ALL", 2, 1, 2, 1, 0.5),
        (1, "gp", "ods", 1, 1, 2, 1, 0.5),
        (1, "gp", "tmp", 1, 0, 0, 0, None),
        (1, "hive", "ALL", 1, 0, 0, 0, None),
        (1, "hive", "ods", 1, 0, 0, 0, None),
    ]


def test_suggests_most_frequent_comment_per_site_with_lexicographic_tiebreak(run_job):
    commented_columns = [
        column(1, n, "ID", comment)
        for n, comment in enumerate(["b", "b", "Z", "Z", "A"])
    ]
    assert run_job(
        "column_comment_suggestions",
        catalog_tables=[
            (1, 1, "gp", "s", "a"),
            (2, 1, "hive", "s", "b"),
            (3, 2, "gp", "s", "a"),
        ],
        catalog_columns=[
            *commented_columns,
            column(1, -1, "id", "b"),
            column(2, 0, "Id", ""),
            column(2, 1, "x"),
            column(3, 1, "id"),
        ],
    ) == [(2, 0, "Id", "Z", 2, 5)]


def test_name_list_audit_reports_unmatched_entries_with_suggested_table(run_job):
    entries = ["orders", " orders", "ORDERS ", "ORDERS ", "served", None]
    assert run_job(
        "name_list_audit",
        catalog_tables=[
            (1, 1, "hive", "dw", "orders"),
            (2, 1, "gp", "public", "served"),
        ],
        name_lists=[
            *((1, "hive_deny", entry) for entry in entries),
            (1, "run_request", "a project"),
        ],
    ) == [
        (1, "hive_deny", " orders", "padding", "orders"),
        (1, "hive_deny", "ORDERS ", "case", "orders"),
        (1, "hive_deny", "served", "unknown", None),
    ]
