"""Tests for the listing and parsing jobs, with hand-computed expected results and synthetic responses and pages."""

import json
from datetime import date, datetime

REPLY_TIME = datetime(2024, 3, 1)
DAY_MS = 86_400_000


def reply_rows(*replies: tuple[str, str]) -> list[tuple]:
    return [
        (reply_id, 1, kind, "asked", "f", REPLY_TIME, 200, body)
        for reply_id, (kind, body) in enumerate(replies)
    ]


def test_each_project_reply_kind_populates_its_own_columns(run_job):
    bodies = {
        "projects": {
            "projects": [{"projectId": 8}, {"projectId": 9, "projectName": "named"}]
        },
        "flows": {"flows": [{"flowId": "first"}, {"flowId": "second"}]},
        "schedule": {"schedule": {"cronExpression": "0 0 1 ? * *"}},
        "graph": {"nodes": [{"id": "a"}, {}, {"id": "b"}]},
    }
    replies = reply_rows(
        *((kind, json.dumps(body)) for kind, body in bodies.items()),
        ("flows", '{"flows": ['),
    )
    columns = (
        "reply_id",
        "project_name",
        "project_id",
        "flow_id",
        "cron_expression",
        "job_ids",
    )
    assert run_job("parse_project_replies", *columns, scheduler_replies=replies) == [
        (0, "named", 9, None, None, None),
        (1, "asked", None, "first", None, None),
        (2, "asked", None, None, "0 0 1 ? * *", None),
        (3, "asked", None, None, None, ["a", "b"]),
    ]


def test_project_description_is_extracted_from_matching_paragraphs(run_job):
    page = """<!-- <p id="project-description">old</p> --><p id="other">no</p>
        <P class=x id="project-description">Loads <b>A</b> &amp; B</P><p id='project-description-2'>daily</p>"""
    replies = reply_rows(
        ("project_page", page), ("project_page", "<p>Please log in</p>")
    )
    actual = run_job(
        "extract_project_description",
        "reply_id",
        "project_desc",
        scheduler_replies=replies,
    )
    assert actual == [(0, "Loads A & B daily"), (1, "")]


def test_schedule_rows_are_parsed_from_third_and_seventh_cells(run_job):
    def make_html_row(*cells) -> str:
        return f"<tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"

    page = (
        "<tr><th>#</th></tr>"
        + make_html_row(1, 2, "<a>daily</a>", 4, 5, 6, "2024-03-02 01:00:00", 8)
        + make_html_row(1, 2, "short")
    )
    replies = reply_rows(("schedule_page", page))
    actual = run_job(
        "extract_schedule_rows",
        "pos",
        "flow_id",
        "next_start",
        scheduler_replies=replies,
    )
    assert actual == [(1, "daily", "2024-03-02 01:00:00"), (2, "short", "")]


def test_only_source_tables_with_columns_are_selected(run_job):
    tables = [
        (1, 1, "mysql", "front", "a"),
        (2, 1, "mysql", "front", "bare"),
        (3, 1, "mysql", "other", "a"),
    ]
    actual = run_job(
        "tables_with_columns",
        "table_id",
        catalog_tables=tables,
        catalog_columns=[(1, 1), (1, 2), (3, 1)],
    )
    assert actual == [(1,)]


def test_allowlist_and_denylist_match_exact_names_per_site(run_job):
    scopes = [
        (site_id, *schema)
        for site_id in (1, 2)
        for schema in [("mysql", "front"), ("gp", "public")]
    ]
    tables = [
        (2 * n + k, *scope, name)
        for n, scope in enumerate(scopes)
        for k, name in enumerate("ab")
    ]
    list_entries = [
        (1, name, entry)
        for name in ("ingest_deny", "gp_allow")
        for entry in ("a", "a", "B", " b", None)
    ]
    inputs = {"catalog_tables": tables, "name_lists": list_entries}
    assert run_job("denylist_filter", "site_id", "table_name", **inputs) == [
        (1, "b"),
        (2, "a"),
        (2, "b"),
    ]
    assert run_job("allowlist_filter", "site_id", "table_name", **inputs) == [(1, "a")]
