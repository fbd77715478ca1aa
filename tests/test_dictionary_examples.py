"""Test the data dictionary jobs on small workbooks against hand-computed results."""

from datetime import date, datetime, timedelta

from storekeep.functions.times import DAY_MS, midnight_ms

MIDNIGHT = datetime(2024, 3, 31)
MIDNIGHT_MS = midnight_ms(date(2024, 3, 31))


def dictionary_row(row_no, name_cell, book="script", site_id=1, **cells):
    return {
        "site_id": site_id,
        "book": book,
        "row_no": row_no,
        "name_cell": name_cell,
        **cells,
    }


def lineage_row(row_no, table, project=None, sources=None, **cells):
    return dictionary_row(
        row_no, table, "manual", schedule_name=project, source_table=sources, **cells
    )


def column(table_id, ordinal, name, comment=None, column_type="int"):
    return table_id, ordinal, name, "int", column_type, None, None, comment


def run(exec_id, project, status, start, end=None):
    return (
        exec_id,
        1,
        project,
        "f",
        status,
        None,
        None,
        MIDNIGHT_MS + start,
        None if end is None else MIDNIGHT_MS + end,
    )


def test_normalize_keeps_last_row_per_name_and_derives_layer_and_sheet(run_job):
    rows = [
        dictionary_row(2, "a", serial_number="ods_1", layer="first"),
        dictionary_row(
            9,
            "\N{IDEOGRAPHIC SPACE}a ",
            serial_number="dwd_2_x",
            link_location="'my sheet'!A1!B",
        ),
        dictionary_row(
            3, """=hyperLink("#'x'!A1", " It's_B ")""", serial_number="plain"
        ),
        dictionary_row(
            4, "A", layer="", serial_number="dim_4", link_location="bare!A1"
        ),
        dictionary_row(5, "no_link"),
        dictionary_row(6, "HYPERLINK without a comma"),
        dictionary_row(7, " "),
        dictionary_row(8, None),
        dictionary_row(2, "a", "manual", serial_number="dm_1"),
    ]
    assert run_job("dictionary_normalize", dictionary_rows=rows) == [
        (1, "manual", "a", 2, 1, "dm_1", "dm", ""),
        (1, "script", "A", 4, 1, "dim_4", "", "bare"),
        (1, "script", "a", 9, 2, "dwd_2_x", "dwd", "my sheet"),
        (1, "script", "its_b", 3, 1, "plain", "plain", "plain"),
        (1, "script", "no_link", 5, 1, None, "", ""),
    ]


def test_column_refresh_uses_matching_platform_or_keeps_existing_sheet(run_job):
    old_sheet = [("old", "text", None)]
    assert run_job(
        "dictionary_column_refresh",
        dictionary_rows=[
            dictionary_row(2, "both", table_type="Hive"),
            dictionary_row(3, "both", table_type="Gp"),
            dictionary_row(4, "bare", table_type="Hive&GP", sheet_columns=old_sheet),
            dictionary_row(5, "uncommented", table_type="gp", sheet_columns=old_sheet),
            dictionary_row(6, "gone"),
        ],
        catalog_tables=[
            (1, 1, "hive", "dw", "both"),
            (2, 1, "gp", "public", "both"),
            (3, 1, "hive", "dw", "bare"),
            (4, 1, "gp", "public", "uncommented"),
            (5, 1, "hive", "dw", "uncommented"),
            (6, 2, "hive", "dw", "gone"),
        ],
        catalog_columns=[
            column(1, 0, "in_hive"),
            column(2, 7, "last", "", "daterange"),
            column(2, 1, "first", "1st", "numeric(9)"),
            column(2, 0, "zeroth", "left out"),
            column(2, 3, "no_comment"),
            column(4, 1, "no_comment"),
        ],
    ) == [
        (1, "bare", 1, "hive", None, None, None),
        (1, "both", 1, "gp", "first", "NUMBER(9)", "1st"),
        (1, "both", 2, "gp", "last", "DATErange", ""),
        (1, "uncommented", 1, "kept", "old", "text", None),
    ]


def test_layer_span_counts_other_layer_rows_but_not_gaps_or_null_serials(run_job):
    serials = {
        2: "ods_1",
        3: None,
        5: "ODS_2",
        6: "dm",
        20: "ods_3",
        21: "dm_4_x",
        22: "dm_5",
    }
    rows = [
        dictionary_row(row_no, "same", serial_number=serial, layer="ignored")
        for row_no, serial in serials.items()
    ]
    assert run_job(
        "layer_row_span",
        dictionary_rows=[
            *rows,
            dictionary_row(4, "t", "manual", serial_number="app_1"),
        ],
    ) == [
        (1, "manual", "app", 4, 4, 1, 0),
        (1, "script", "ODS", 5, 5, 1, 0),
        (1, "script", "dm", 6, 22, 3, 1),
        (1, "script", "ods", 2, 20, 2, 2),
    ]


def test_table_denied_in_hive_is_still_reported_missing_if_allowed_in_gp(run_job):
    hive_tables = ["known", "Known", "dmz_both", "denied", "denied_but_served"]
    gp_tables = ["dmz_both", "denied_but_served", "not_allowed", "uncommented"]
    assert run_job(
        "missing_tables",
        dictionary_rows=[
            dictionary_row(2, " known"),
            dictionary_row(2, "Known", "manual"),
        ],
        catalog_tables=[
            (n, 1, "hive", "dw", name) for n, name in enumerate(hive_tables)
        ]
        + [(n, 1, "gp", "public", name) for n, name in enumerate(gp_tables, 10)]
        + [(20, 1, "hive", "other", "elsewhere")],
        catalog_columns=[
            column(10, 1, "c", ""),
            column(11, 1, "c", ""),
            column(12, 1, "c", ""),
            column(13, 0, "c", ""),
        ],
        name_lists=[
            (1, "hive_deny", name) for name in ("denied", "denied_but_served", "Known ")
        ]
        + [
            (1, "gp_allow", name)
            for name in (
                "dmz_both",
                "denied_but_served",
                "denied_but_served",
                "uncommented",
            )
        ],
    ) == [
        (1, "Known", "hive", 1, "tmp"),
        (1, "denied_but_served", "gp", 11, "tmp"),
        (1, "dmz_both", "hive", 2, "dm"),
    ]


def test_unmatched_tables_reports_multiple_reasons_per_table(run_job):
    assert run_job(
        "unmatched_tables",
        dictionary_rows=[
            dictionary_row(2, "bare"),
            dictionary_row(3, "bare", table_type="GP"),
            dictionary_row(4, "fine"),
            dictionary_row(2, "fine", "manual"),
        ],
        catalog_tables=[
            (1, 1, "gp", "public", "bare"),
            (2, 1, "hive", "dw", "bare"),
            (3, 1, "hive", "dw", "fine"),
            (4, 1, "gp", "public", "denied"),
        ],
        catalog_columns=[column(1, 0, "c", "ordinal 0 does not count")],
        name_lists=[(1, "manual_deny", "denied")],
    ) == [
        (1, "bare", "no_columns"),
        (1, "bare", "no_live_table"),
        (1, "bare", "no_manual_entry"),
    ]


def test_lineage_uses_shortest_path_and_handles_cycles(run_job):
    rows = [
        lineage_row(2, "a", sources="superseded"),
        lineage_row(3, "a", sources="raw，c"),
        lineage_row(4, "b", sources=" a ,,b"),
        lineage_row(5, "c", sources="b\nraw"),
        lineage_row(6, "raw", sources="raw"),
        dictionary_row(2, "a", source_table="other book"),
    ]
    assert run_job(
        "table_lineage",
        "table_name",
        "upstream_table",
        "distance",
        "is_origin",
        dictionary_rows=rows,
    ) == [
        *[("a", "b", 2, False), ("a", "c", 1, False), ("a", "raw", 1, True)],
        *[("b", "a", 1, False), ("b", "c", 2, False), ("b", "raw", 2, True)],
        *[("c", "a", 2, False), ("c", "b", 1, False), ("c", "raw", 1, True)],
    ]


def test_failure_impact_uses_only_latest_run_per_project_since_midnight(run_job):
    assert run_job(
        "failure_impact",
        dictionary_rows=[
            lineage_row(2, "a", " failed"),
            lineage_row(3, "b", "unknown", "a", principal="ann"),
            lineage_row(4, "c", "recovered", "b, a"),
            lineage_row(5, "d", "yesterday"),
            lineage_row(6, "e", "running"),
        ],
        execution_flows=[
            *[
                run(1, "failed", 50, 0),
                run(2, "failed", 70, 0),
                run(3, "unknown", None, 5),
            ],
            *[
                run(5, "recovered", 70, 1),
                run(4, "recovered", 50, 2),
                run(6, "yesterday", 70, -1),
            ],
            run(7, "running", 30, 1),
        ],
    ) == [(1, "a", 0, 1, None), (1, "b", 0, 2, "ann"), (1, "c", 1, 2, None)]


def test_runs_join_lock_waits_with_inclusive_start_and_exclusive_end(run_job):
    sample_times = [
        MIDNIGHT + timedelta(minutes=minutes) for minutes in (-1, 0, 45, 50, 60)
    ]
    samples = [
        (1, sampled_at, pid, 7, "ShareLock", sampled_at == sample_times[3])
        for sampled_at in sample_times
        for pid in (1, None)
    ]
    assert run_job(
        "runs_blocked_by_locks",
        dictionary_rows=[lineage_row(2, "t", "p ")],
        catalog_tables=[(7, 1, "gp", "public", "t")],
        lock_samples=[*samples, (2, sample_times[3], 1, 7, "ShareLock", False)],
        execution_flows=[
            run(1, "p", 50, 0, 3_600_000),
            run(2, "p", 50, 0, 0),
            run(3, "p", 30, 0),
            run(4, "P", 50, 0, 9),
        ],
    ) == [(1, "t", 1, "p", 2, sample_times[1], sample_times[2])]


def test_input_is_fresh_only_if_upstream_succeeded_between_midnight_and_run_start(
    run_job,
):
    upstream_runs = [
        run(10, "up", 50, -9, -1),
        run(11, "up", 70, 0, 5),
        run(12, "up", 50, 0, 20),
        run(13, "up", 50, 0, DAY_MS),
    ]
    start_offsets = {1: 19, 2: 20, 3: DAY_MS, 4: 3 * DAY_MS}
    assert run_job(
        "stale_input_runs",
        *("exec_id", "upstream_project", "last_ready", "next_ready"),
        dictionary_rows=[
            lineage_row(2, "a", "up"),
            lineage_row(3, "b", "down", "a, c"),
            lineage_row(4, "c", "down", "unknown, a"),
        ],
        execution_flows=[
            *upstream_runs,
            *(
                run(exec_id, "down", 50, offset, offset)
                for exec_id, offset in start_offsets.items()
            ),
            run(5, "down", 70, 1, 2),
        ],
    ) == [
        (1, "up", MIDNIGHT_MS - 1, MIDNIGHT_MS + 20),
        (4, "up", MIDNIGHT_MS + DAY_MS, None),
    ]
