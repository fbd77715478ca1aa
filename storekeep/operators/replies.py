"""Validation of captured scheduler HTTP replies and parsing of the runs they report."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from storekeep.functions.json_text import is_json_object, json_field, json_list
from storekeep.functions.text import is_non_empty
from storekeep.functions.times import start_of_day

JSON_KINDS = ("projects", "flows", "schedule", "executions", "graph")
PAGE_KINDS = ("schedule_page", "project_page")
REPLY_ORDER = ("captured_at", "reply_id")
HTTP_OK = 200
LANDED = "landed"

_EXECUTION_SCHEMA = """struct<
    execId: bigint, submitUser: string, status: string, submitTime: bigint, startTime: bigint, endTime: bigint>"""


def captured_on(replies: DataFrame, day: date) -> DataFrame:
    """Return the replies captured on ``day``, using a range filter to allow predicate pushdown."""
    return captured_before(replies, day + timedelta(1)).filter(
        col("captured_at") >= start_of_day(day)
    )


def captured_before(replies: DataFrame, day: date) -> DataFrame:
    """Return the replies captured before the start of ``day``."""
    return replies.filter(col("captured_at") < start_of_day(day))


def classify_reply() -> Column:
    """Classify a reply as 'http_error', 'empty', 'unknown_kind' or 'malformed', or as 'landed' if valid."""
    kind, body = col("kind"), col("body")
    is_complete = when(
        kind.isin(*PAGE_KINDS), body.contains("</html>") | body.rlike("</(?i)html>")
    ).otherwise(is_json_object(body))
    return (
        when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(~is_non_empty(body), "empty")
        .when(~kind.isin(*JSON_KINDS, *PAGE_KINDS), "unknown_kind")
        .when(~is_complete, "malformed")
        .otherwise(LANDED)
    )


def _is_usable() -> Column:
    """Check for HTTP 200 and a parsable body. Truncated JSON fails; truncated HTML still has usable closed elements."""
    body = col("body")
    is_parsable = when(col("kind").isin(*PAGE_KINDS), body.isNotNull()).otherwise(
        is_json_object(body)
    )
    return col("http_status").eqNullSafe(HTTP_OK) & is_parsable


def usable_replies(replies: DataFrame, *kinds: str) -> DataFrame:
    """Return the replies of the given kinds that have HTTP status 200 and a parsable body."""
    return replies.filter(col("kind").isin(*kinds) & _is_usable())


def rejected_replies(replies: DataFrame, *kinds: str) -> DataFrame:
    """Return the unusable replies of the given kinds, with all columns plus the rejection reason in ``verdict``."""
    return replies.filter(col("kind").isin(*kinds) & ~_is_usable()).withColumn(
        "verdict", classify_reply()
    )


def parse_run_reports(replies: DataFrame) -> DataFrame:
    """Explode each ``executions`` reply into one typed row per run, with its index in the reply as ``pos``."""
    reply_cols = [
        "reply_id",
        "site_id",
        "project_name",
        "flow_id",
        "captured_at",
        "project_id",
    ]
    return (
        usable_replies(replies, "executions")
        .withColumn("project_id", json_field(col("body"), "projectId", "bigint"))
        .select(
            *reply_cols,
            posexplode(json_list(col("body"), "executions", _EXECUTION_SCHEMA)).alias(
                "pos", "run"
            ),
        )
        .select(
            *reply_cols,
            "pos",
            col("run.execId").alias("exec_id"),
            col("run.submitUser").alias("submit_user"),
            col("run.status").alias("status"),
            col("run.submitTime").alias("submit_time"),
            col("run.startTime").alias("start_time"),
            col("run.endTime").alias("end_time"),
        )
    )
