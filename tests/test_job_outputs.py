"""Tests for the side outputs that jobs write or queue, and for the effect of job arguments.

All scheduler responses and logs in this module, including the malformed ones, are synthetic.
"""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from storekeep.functions.times import HOUR_MS, midnight_ms
from storekeep.plans.backups.folders import backup_retention
from storekeep.plans.catalog.documentation import design_manual
from storekeep.plans.counts import row_counts
from storekeep.plans.ingest import loads, specs
from storekeep.plans.locks.statements import statement_table_usage
from storekeep.plans.locks.waits import lock_kill_list
from storekeep.plans.scheduler import projects, requests, schedules
from storekeep.sources.outputs import JobOutput
from storekeep.sources.versioned import VersionedFolder
from tests.build import (
    make_data_dir,
    read_document,
    make_df,
    read_output,
    collect_sorted,
)

DAY = date(2024, 3, 31)
NOON = datetime(2024, 3, 31, 12)


def reply_row(reply_id, kind, project, body, timestamp=NOON, status=200, site_id=1):
    return (
        reply_id,
        site_id,
        kind,
        project,
        None,
        timestamp,
        status,
        body if isinstance(body, str) else json.dumps(body),
    )


def schedule_page(*flows: str) -> str:
    return "".join(
        f"<tr>{'<td></td>' * 2}<td>{flow}</td>{'<td></td>' * 3}<td>2024-03-31 01:00</td></tr>"
        for flow in flows
    )


def messages(spark, out_dir) -> list[str]:
    return sorted(
        json.loads(row.payload)["text"]["content"]
        for row in JobOutput(spark, out_dir).outbox.read().collect()
    )


@pytest.fixture
def scheduler_dir(spark, tmp_path) -> str:
    return make_data_dir(
        tmp_path,
        scheduler_replies=[
            reply_row(
                1,
                "projects",
                None,
                {
                    "projects": [
                        {"projectId": 7, "projectName": "p"},
                        {"projectName": "bare"},
                    ]
                },
            ),
            reply_row(2, "flows", "p", {"flows": [{"flowId": "f"}, {"flowId": "g"}]}),
            reply_row(3, "flows", "p", '{"flows": [{"flowId": "cut"}'),
            reply_row(4, "schedule", "p", "", status=502),
            reply_row(5, "graph", "p", {"nodes": [{"id": "j"}]}),
            reply_row(6, "executions", "p", "<html>Please sign in</html>"),
        ],
        execution_flows=[(n, 1, "p", "f", 50, None, 0, n, -1) for n in range(3)],
        job_logs=[(2, "j", NOON, "x" * 300_000)],
        name_lists=[(1, "run_request", name) for name in ("p", " p", "bare", "P")]
        + [(1, "log_request", "p", "typo")],
        backup_files=[
            (1, "archives", "20240301", "p.zip", 5),
            (1, "archives", "20240301", "bare.zip", 0),
        ],
    )


def test_schedule_capture_overwrites_run_day_even_when_empty(spark, tmp_path, out_dir):
    for flows in (["a", "b"], []):
        page = reply_row(
            1, "schedule_page", None, schedule_page(*flows), datetime(2024, 3, 30, 23)
        )
        schedules.next_day_flows(
            spark, make_data_dir(tmp_path, scheduler_replies=[page]), out_dir=out_dir
        )
        assert collect_sorted(
            read_output(spark, out_dir, "expected_flows"), "run_day", "flow_id"
        ) == [(DAY, flow) for flow in flows]
        assert collect_sorted(read_output(spark, out_dir, "empty_captures")) == (
            [] if flows else [(1, DAY, 1)]
        )


def test_dimension_gets_unique_ids_and_invalid_replies_are_quarantined(
    spark, scheduler_dir, out_dir
):
    projects.project_dimension_refresh(
        spark, scheduler_dir, load_time=NOON, out_dir=out_dir
    )
    projects.parse_run_replies(spark, scheduler_dir, out_dir=out_dir)
    dimension_df = read_output(spark, out_dir, "project_dimension")
    assert collect_sorted(dimension_df.drop("id")) == [
        (1, "bare", "", "", "", "", NOON, NOON),
        (1, "p", "7", "", "f", "", NOON, NOON),
    ]
    assert len(set(collect_sorted(dimension_df.dropna(), "id"))) == 2
    rejected_df = read_output(spark, out_dir, "rejected_project_replies").union(
        read_output(spark, out_dir, "rejected_run_replies")
    )
    assert collect_sorted(rejected_df, "reply_id", "verdict") == [
        (3, "malformed"),
        (4, "http_error"),
        (6, "malformed"),
    ]


def test_unresolved_requests_are_reported(spark, scheduler_dir, out_dir):
    for job in (
        requests.flow_start_requests,
        requests.recent_runs,
        requests.last_run_job_log,
    ):
        job(spark, scheduler_dir, out_dir=out_dir)
    projects.scheduler_migration_plan(spark, scheduler_dir, out_dir=out_dir)
    assert collect_sorted(read_output(spark, out_dir, "start_orders")) == [
        (1, "p", "f")
    ]
    assert collect_sorted(read_output(spark, out_dir, "unknown_projects")) == [
        (1, "P", 1)
    ]
    assert collect_sorted(read_output(spark, out_dir, "requests_without_flow")) == [
        (1, "P"),
        (1, "bare"),
    ]
    assert collect_sorted(read_output(spark, out_dir, "unknown_jobs")) == [
        (1, "p", "f", "typo", ["j"])
    ]
    assert collect_sorted(read_output(spark, out_dir, "projects_without_archive")) == [
        (1, "bare")
    ]


def test_request_jobs_accept_single_project_argument(spark, scheduler_dir):
    assert collect_sorted(
        requests.recent_runs(spark, scheduler_dir, project=" p", count=2),
        "run_rank",
        "exec_id",
    ) == [(1, 2), (2, 1)]
    log_df = requests.last_run_job_log(
        spark, scheduler_dir, project="p", job="j", site_id=1
    )
    assert collect_sorted(log_df) == [(1, "p", "j", "ok", "f", 2, "x" * 300_000)]
    with pytest.raises(ValueError, match="both"):
        requests.last_run_job_log(spark, scheduler_dir, project="p")


def test_run_history_merge_never_overwrites_newer_records(spark, out_dir):
    older = reply_row(
        1,
        "executions",
        "p",
        {
            "executions": [
                {"execId": n, "status": "RUNNING", "endTime": -1} for n in (1, 2)
            ]
        },
    )
    newer = reply_row(
        2,
        "executions",
        "p",
        {"executions": [{"execId": 2, "status": "FAILED"}, {"execId": 2**40}, {}]},
    )
    for batch in ([newer], [older], []):
        history_df = projects.merge_run_history(
            make_df(spark, "scheduler_replies", batch), JobOutput(spark, out_dir)
        )
    assert collect_sorted(history_df, "exec_id", "status", "end_time") == [
        (1, "RUNNING", -1),
        (2, "FAILED", None),
        (2**40, None, None),
    ]


def test_row_count_monitor_appends_and_compares_with_its_previous_count(
    spark, tmp_path, out_dir
):
    data_dir = make_data_dir(
        tmp_path,
        count_history=[(1, "name_lists", "Lists", 160, DAY)],
        name_lists=[(1, "x")] * 3 + [(2, "x")],
    )
    for day in (date(2024, 4, 1), date(2024, 4, 1), date(2024, 4, 2)):
        row_counts.row_count_monitor(
            spark,
            data_dir,
            day=day,
            tables=["name_lists", "name_lists"],
            out_dir=out_dir,
        )
    history = collect_sorted(
        read_output(spark, out_dir, "count_history"),
        "statistics_date",
        "table_cnt",
        "ratio",
    )
    assert history == [
        (DAY, 160, None),
        *[(date(2024, 4, 1), 3, 0.0188)] * 2,
        (date(2024, 4, 2), 3, 1.0),
    ]
    assert messages(spark, out_dir) == [
        "Row counts 2024-04-01\nLists(name_lists) rows=3 ratio=0.0188",
        "Row counts 2024-04-02\nLists(name_lists) rows=3 ratio=1.0000",
    ]
    with pytest.raises(ValueError, match="at least one"):
        row_counts.row_count_monitor(spark, data_dir, tables=[])


def test_row_count_report_accepts_custom_templates(spark, tmp_path, out_dir):
    data_dir = make_data_dir(
        tmp_path, count_history=[(1, "b", "{x}", 2, DAY), (1, "a", None, 1, DAY)]
    )
    row_counts.row_count_report(
        spark,
        data_dir,
        header="站点 {site_id}",
        line="{table_desc}: {table_cnt}",
        out_dir=out_dir,
    )
    assert messages(spark, out_dir) == ["站点 1\n: 1\n{x}: 2"]


def test_removal_list_contains_only_expired_folders(spark, tmp_path, out_dir):
    listing = [
        ("20190101", None),
        ("20200101", "a", 1),
        ("20200101", "a", 2),
        ("20220101", "a"),
        ("20240101", None),
    ]
    listing += [("20240230", "a"), ("latest", "a")]
    backup_retention(
        spark,
        make_data_dir(tmp_path, backup_files=[(1, "d", *entry) for entry in listing]),
        keep=2,
        out_dir=out_dir,
    )
    assert collect_sorted(read_output(spark, out_dir, "removal_list")) == [
        (1, "d", "20190101", None, None),
        (1, "d", "20200101", "a", 2),
    ]


def test_error_limit_gate_enforces_both_limits_and_quarantines_all_bad_rows(
    spark, tmp_path, out_dir
):
    valid_reading = ("2024-03-10 02:30:00", "-1", None)
    readings = (
        [(1, *valid_reading)] * 49
        + [(1, "", "7.0", "7")]
        + [(2, *valid_reading)] * 48
        + [(2, None, None, " 7")]
    )
    result_df = loads.error_limit_gate(
        spark,
        make_data_dir(tmp_path, data_grow_info=readings),
        max_bad_records=1,
        out_dir=out_dir,
    )
    assert collect_sorted(result_df, "table_id", "passed", "loaded_rows") == [
        (1, True, 49),
        (2, False, 0),
    ]
    assert (
        collect_sorted(read_output(spark, out_dir, "size_readings"))
        == [(1, datetime(2024, 3, 10, 2, 30), -1, None)] * 49
    )
    rejected = collect_sorted(
        read_output(spark, out_dir, "rejected_size_readings"),
        "table_id",
        "failed_columns",
    )
    assert rejected == [(1, ["create_time", "total_records"]), (2, ["total_size"])]


def test_lock_kill_list_writes_underlying_lock_waits(spark, tmp_path, out_dir):
    data_dir = make_data_dir(
        tmp_path,
        lock_samples=[
            (1, NOON, 1, 7, "a", False),
            (1, NOON, 2, 7, "a", True),
            (1, NOON, 2, 7, "b", True),
        ],
        session_samples=[
            (1, NOON, 1, "ann", "select 1"),
            (1, NOON, 2, "bob", "vacuum"),
        ],
        catalog_tables=[(7, 1, "gp", "public", "t")],
    )
    lock_kill_list(spark, data_dir, out_dir=out_dir)
    lock_waits = collect_sorted(
        read_output(spark, out_dir, "lock_waits"),
        "table_name",
        "w_user",
        "waiting_query",
        "l_user",
        "locking_query",
    )
    assert lock_waits == [("public.t", "ann", "select 1", "bob", "vacuum")]
    assert collect_sorted(read_output(spark, out_dir, "sessions_to_end"), "pid") == [
        (2,)
    ]


def test_table_usage_reports_users_and_unused_tables(spark, tmp_path):
    tables = [
        (1, "public", "t"),
        (1, "public", "T"),
        (1, "old", "t"),
        (1, "public", "Mixed"),
        (2, "public", "t"),
    ]
    samples = [
        ("ann", "select 1 from t"),
        ("ann", "select 2 from PUBLIC.t, t, gone"),
        ("ann", "update t set x = 1"),
    ]
    samples += [
        (None, 'vacuum "T"'),
        ("bob", "select * from mixed"),
        ("bob", "<IDLE> from old.t"),
        ("bob", None),
    ]
    data_dir = make_data_dir(
        tmp_path,
        catalog_tables=[
            (n, site_id, "gp", *name) for n, (site_id, *name) in enumerate(tables)
        ]
        + [(9, 1, "hive", "dw", "t")],
        session_samples=[(1, NOON, pid, *sample) for pid, sample in enumerate(samples)],
    )
    assert collect_sorted(
        statement_table_usage(spark, data_dir),
        "table_id",
        "usename",
        "usage",
        "read_samples",
        "write_samples",
    ) == [
        (0, "ann", "read+write", 2, 1),
        (1, None, "maintenance", 0, 0),
        (2, None, "unused", 0, 0),
        (3, "bob", "read", 1, 0),
        (4, None, "unused", 0, 0),
    ]


def test_design_manual_writes_one_document_per_site_with_documented_tables(
    spark, tmp_path, out_dir
):
    data_dir = make_data_dir(
        tmp_path,
        catalog_tables=[
            (1, 1, "gp", "public", "b", "B"),
            (2, 1, "gp", "public", "a"),
            (3, 2, "gp", "public", "bare"),
        ],
        catalog_columns=[
            (1, 10, "y", "numeric", "numeric(2)", None, "now()", "a|b\nc"),
            (1, 2, "x", "int", "int", True, "nextval('s')", ""),
            (2, 1, "z", "date", "date", False, "0", "Z"),
        ],
    )
    design_manual(spark, data_dir, out_dir=out_dir)
    manual_dir = VersionedFolder(spark, f"{out_dir}/design_manual").current_folder()
    table_header = [
        "",
        "| Column | Type | Nullable | Default | Description |",
        "| --- | --- | --- | --- | --- |",
    ]
    assert read_document(manual_dir, 1).splitlines() == [
        *(
            "# 1 Tables of site 1",
            "",
            "## 1.1 a ",
            *table_header,
            "| Z | DATE | Y | 0 | Z |",
        ),
        *(
            "",
            "## 1.2 b B",
            *table_header,
            "| X | INT |  |  |  |",
            r"| Y | NUMBER(2) | Y | now | a\|b<br>c |",
        ),
    ]
    assert not Path(manual_dir, "site_id=2").exists()
    assert collect_sorted(read_output(spark, out_dir, "tables_left_out")) == [
        (2, "bare")
    ]


def test_ddl_dump_preserves_order_across_part_files(
    spark, hostile_dir, out_dir, many_blocks
):
    statements = collect_sorted(
        specs.source_ddl_dump(spark, hostile_dir, out_dir=out_dir).filter(
            "site_id = 1"
        ),
        "dump_no",
        "ddl",
    )
    dump_dir = VersionedFolder(spark, f"{out_dir}/ddl_dump").current_folder()
    assert len(list(Path(dump_dir, "site_id=1").glob("part-*"))) > 1
    assert read_document(dump_dir, 1) == "".join(
        f"{ddl};\n-----\n" for _, ddl in statements
    )


def test_late_arriving_count_is_used_by_next_run(spark, tmp_path, out_dir):
    runs = [(n, 1, "p", "f") for n in range(10)]
    comparisons = []
    for last_day in (30, 31):
        history = [(1, "execution_flows", None, 5, date(2024, 3, last_day))]
        data_dir = make_data_dir(tmp_path, execution_flows=runs, count_history=history)
        counts_df = row_counts.row_count_monitor(
            spark, data_dir, tables=["execution_flows"], out_dir=out_dir
        )
        comparisons += collect_sorted(counts_df, "previous_cnt", "ratio")
    assert comparisons == [(0, 0.0), (5, 2.0)]
