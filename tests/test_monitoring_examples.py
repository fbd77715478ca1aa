"""Tests for the run, count, lock and backup jobs on small inputs with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from storekeep.functions.times import midnight_ms

NOON = datetime(2024, 3, 31, 12)


def march_date(day):
    return date(2024, 3, day)


def run(exec_id, status, start, end=None, flow="f", project="p"):
    return exec_id, 1, project, flow, status, None, None, start, end


def count(day, row_count, hour=0, table="t"):
    return (
        1,
        table,
        None,
        row_count,
        march_date(day),
        None if hour is None else datetime(2024, 4, 1, hour),
    )


def backup_row(folder, path, size, dataset="archives"):
    return 1, dataset, folder, path, size


def test_day_over_day_ratio_requires_previous_calendar_day(run_job):
    history = [
        count(1, 160, 2),
        count(1, 999, 1),
        count(1, 999, None),
        count(2, 3),
        count(2, 2),
        count(2, None),
    ]
    assert run_job(
        "day_over_day_ratio",
        *("statistics_date", "table_cnt", "previous_cnt", "ratio"),
        count_history=[*history, count(3, None), count(4, 8), count(4, 8), count(6, 8)],
    ) == [
        (march_date(1), 160, 0, 0),
        (march_date(2), 3, 160, 0.0188),
        (march_date(3), None, 3, None),
        (march_date(4), 8, 0, 0),
        (march_date(6), 8, 0, 0),
    ]


def test_row_count_anomaly_thresholds_are_exclusive(run_job):
    latest_counts = {
        "emptied": 0,
        "drop": 49,
        "at half": 50,
        "at one and a half": 150,
        "spike": 151,
        "negative": -1,
    }
    prior_counts = [(1, 9000), (2, 90), (6, 100), (7, 110), (8, 120)]
    history = [
        count(day, row_count, table=table)
        for table, latest in latest_counts.items()
        for day, row_count in [*prior_counts, (9, latest)]
    ]
    short_history = [
        count(7, 100, table="new"),
        count(8, 100, table="new"),
        count(9, 0, table="new"),
    ]
    assert run_job("row_count_anomalies", count_history=history + short_history) == [
        (1, kind, march_date(9), latest_counts[kind], 100, 4, kind)
        for kind in ("drop", "emptied", "spike")
    ]


def test_stalled_tables_report_same_day_project_run_status(run_job):
    daily_counts = [(1, 5), (2, 5), (3, 5), (4, 5), (6, 5), (7, None), (8, None)]
    march_2_ms = midnight_ms(march_date(2))
    march_3_ms = midnight_ms(march_date(3))
    entry = {
        "site_id": 1,
        "book": "manual",
        "row_no": 2,
        "name_cell": "t",
        "schedule_name": " p",
    }
    assert run_job(
        "stalled_tables",
        count_history=[
            *(count(*daily_count) for daily_count in daily_counts),
            count(1, 0, table="u"),
            count(2, 0, table="u"),
        ],
        dictionary_rows=[
            entry,
            entry | {"row_no": 3, "name_cell": "u", "schedule_name": " "},
        ],
        execution_flows=[
            run(1, 50, march_2_ms),
            run(2, 70, march_3_ms - 1),
            run(3, None, march_3_ms),
        ],
    ) == [
        (1, "t", march_date(2), 5, "p", "succeeded"),
        (1, "t", march_date(3), 5, "p", "not_succeeded"),
        (1, "t", march_date(4), 5, "p", "not_run"),
        (1, "u", march_date(2), 0, None, "no_project"),
    ]


def test_last_valid_table_size_is_forward_filled(run_job):
    readings = [
        (1, "2024-03-29 00:00:00", None, "99"),
        (1, "2024-03-29 08:00:00", None, "9"),
        (1, "2024-03-29 08:00:00", None, "10"),
        (1, "2024-03-30 24:00:00", None, "77"),
        (1, "2024-03-30 00:00:00", None, "1" * 16),
        (2, "2024-03-31 23:59:59", None, "05"),
        (2, "2024-04-01 00:00:00", None, "77"),
        (9, "2024-03-01 00:00:00", None, "77"),
    ]
    tables = [(1, 1, "hive", "dw", "ods_a"), (2, 1, "hive", "dw", "odsb")]
    assert run_job(
        "storage_growth_by_layer", data_grow_info=readings, catalog_tables=tables
    ) == [
        (1, "ods", march_date(29), 1, 10, None),
        (1, "ods", march_date(30), 1, 10, 0),
        (1, "ods", march_date(31), 2, 15, 5),
    ]


def test_growth_forecast_requires_seven_points_and_is_non_negative(run_job):
    trends = {1: (7, 100, 10), 2: (7, 100, -10), 3: (8, 5, 0), 4: (6, 100, 10)}
    readings = [
        (table_id, f"2024-02-{2 * n + 1:02} 12:00:00", None, str(intercept + slope * n))
        for table_id, (num_points, intercept, slope) in trends.items()
        for n in range(num_points)
    ]
    actual = run_job(
        "table_growth_forecast",
        data_grow_info=[*readings, *readings, (1, "2024-02-01 00:00:00", None, "999")],
    )
    assert actual == [
        pytest.approx(row) for row in [(1, 7, 5, 545), (2, 7, -5, 0), (3, 8, 0, 5)]
    ]


def test_deadlock_requires_wait_cycle_between_distinct_sessions(run_job):
    # Map each pid to (held relation, awaited relation).
    sessions = {
        1: (10, 11),
        2: (11, 10),
        3: (12, 10),
        4: (13, 13),
        5: (14, 14),
        6: (14, 14),
        7: (11, None),
        None: (10, 12),
    }
    locks = [
        (1, NOON, pid, relations[n], "ShareLock", n == 0)
        for pid, relations in sessions.items()
        for n in (0, 1, 1)
    ]
    assert run_job(
        "deadlock_groups", "pid", "group_pid", "group_size", lock_samples=locks
    ) == [
        *[(1, 1, 2), (2, 1, 2)],
        *[(5, 5, 2), (6, 5, 2)],
    ]


def test_valid_archive_requires_dated_folder_and_nonzero_size(run_job):
    # These scheduler responses are synthetic.
    projects_body = json.dumps(
        {"projects": [{"projectName": name} for name in ("a", "b", "c", "a", None)]}
    )
    ignored_body = '{"projects": [{"projectName": "x"}]}'
    replies = [
        (NOON, 200, projects_body),
        (NOON, 500, ignored_body),
        (NOON, 200, ignored_body[:-1]),
        (datetime(2024, 3, 30), 200, ignored_body),
    ]
    assert run_job(
        "archive_backup_audit",
        scheduler_replies=[
            (n, 1, "projects", None, None, *reply) for n, reply in enumerate(replies)
        ],
        backup_files=[
            *[
                backup_row("20240331", "a.zip", 0),
                backup_row("20240331", "a.zip", 1),
                backup_row("20240229", "a.zip", 1),
            ],
            *[
                backup_row("20240331", "b.zip", None),
                backup_row("20240329", "b.zip", 1),
                backup_row("20240329", "b.zip", 1),
            ],
            *[
                backup_row("20240401", "c.zip", 1),
                backup_row("20240230", "c.zip", 1),
                backup_row("20240331", "C.zip", 1),
            ],
        ],
    ) == [
        (1, "a", "ok", 2, march_date(31), 0),
        (1, "b", "empty", 1, march_date(29), 2),
        (1, "c", "missing", 0, None, None),
    ]


def test_backup_diff_compares_with_previous_folder_even_if_empty(run_job):
    first_files = [backup_row("20240301", "a", 1), backup_row("20240301", "b", None)]
    second_files = [
        backup_row("20240305", "a", 1),
        backup_row("20240305", "a", 2),
        backup_row("20240305", "b", 3),
        backup_row("20240305", "c", 0),
    ]
    later_files = [
        backup_row("20240306", None, None),
        backup_row("2024037", "a", 1),
        backup_row("20240307", "a", 1, "other"),
    ]
    assert run_job(
        "backup_folder_diff", backup_files=first_files + second_files + later_files
    ) == [
        (1, "20240305", "a", "20240301", "resized", 1, 2),
        (1, "20240305", "c", "20240301", "added", None, 0),
        (1, "20240306", "a", "20240305", "removed", 2, None),
        (1, "20240306", "b", "20240305", "removed", 3, None),
        (1, "20240306", "c", "20240305", "removed", 0, None),
    ]


def test_gaps_are_detected_from_first_valid_snapshot_to_last_day(run_job):
    snapshots = [
        ("20240320", 0),
        ("20240325", 1),
        ("20240326", None),
        ("20240328", 1),
        ("20240329", 1),
        ("20240401", 1),
    ]
    files = [
        *(backup_row(folder, "part", size) for folder, size in snapshots),
        backup_row("20240327", None, 5),
    ]
    assert run_job(
        "snapshot_gaps",
        backup_files=[*files, backup_row("20240301", "part", 0, "never good")],
    ) == [
        (1, "archives", march_date(26), march_date(27), 2, False),
        (1, "archives", march_date(30), march_date(31), 2, True),
    ]
