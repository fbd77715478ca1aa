"""Daily health metrics for workflow runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    lit,
    sort_array,
    when,
)

from storekeep.functions.json_text import chat_payload
from storekeep.functions.statuses import (
    OUTCOMES,
    SUCCEEDED,
    status_outcome,
    status_label,
)
from storekeep.functions.text import render_template
from storekeep.functions.times import (
    epoch_ms_to_date,
    midnight_ms,
    readable,
    readable_end,
)
from storekeep.operators.ordering import latest_by, top_n
from storekeep.operators.skew import filter_by_keys

PROJECT_KEY = ("site_id", "project_name")
FLOW_KEY = (*PROJECT_KEY, "flow_id")
RUN_ORDER = ("start_time", "exec_id")

# The daily check identifies flows by name only, so same-named flows in different projects share one status.
FLOW_DAY_KEY = ("site_id", "run_day", "flow_id")


def started_runs(runs: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the runs that have started, adding the start date as ``run_day``."""
    return runs.filter(col("start_time") >= 0).withColumn(
        "run_day", epoch_ms_to_date(col("start_time"), timezone)
    )


def started_since(runs: DataFrame, day: date, timezone: str = "UTC") -> DataFrame:
    """Return the runs started on or after ``day``, filtering on the raw column to allow predicate pushdown."""
    return runs.filter(col("start_time") >= midnight_ms(day, timezone))


def labelled_runs(runs: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return runs with their outcome, status label and formatted timestamps."""
    return runs.select(
        "exec_id",
        "site_id",
        "flow_id",
        status_outcome(col("status")).alias("outcome"),
        status_label(col("status")).alias("status_label"),
        readable(col("start_time"), timezone).alias("started"),
        readable_end(col("end_time"), timezone).alias("ended"),
    )


def status_counts(runs: DataFrame) -> DataFrame:
    """Count runs by site and status, including each status's label and outcome."""
    status = col("status")
    return runs.groupBy("site_id", "status").agg(
        status_label(status).alias("status_label"),
        status_outcome(status).alias("outcome"),
        count("*").alias("runs"),
    )


def get_latest_daily_runs(dated_runs: DataFrame) -> DataFrame:
    """Return the latest run and the run count for each flow and ``run_day``."""
    projected_runs = dated_runs.select(
        *FLOW_DAY_KEY, "exec_id", "project_name", "status", "start_time"
    )
    return latest_by(projected_runs, FLOW_DAY_KEY, RUN_ORDER, count_as="runs")


def outcome_counts(latest_runs: DataFrame) -> DataFrame:
    """Count flows per site and day by the outcome of their latest run, and list the unsuccessful ones."""
    outcome = status_outcome(col("status"))
    failed_flows = collect_list(when(outcome == "not_succeeded", col("flow_id")))
    return latest_runs.groupBy("site_id", "run_day").agg(
        *(count_if(outcome == name).alias(name) for name in OUTCOMES),
        array_join(sort_array(failed_flows), "\n").alias("failed_flows"),
    )


def run_health(dated_runs: DataFrame) -> DataFrame:
    """Return :func:`outcome_counts` per site and day, setting ``alert`` if any flow's latest run was unsuccessful."""
    latest_runs = latest_by(
        dated_runs.select(*FLOW_DAY_KEY, *RUN_ORDER, "status"), FLOW_DAY_KEY, RUN_ORDER
    )
    return outcome_counts(latest_runs).withColumn("alert", col("not_succeeded") > 0)


def format_health_alerts(health: DataFrame) -> DataFrame:
    """Build a chat message for each alerting row of :func:`run_health`. Also requires an ``expected_flows`` column."""
    schedule_line = when(
        col("expected_flows").isNull(), "No schedule was captured for this day"
    ).otherwise(render_template("Expected flows: {n}", n="expected_flows"))
    counts_line = concat_ws(
        ", ",
        render_template("Succeeded: {n}", n="succeeded"),
        when(col("running") > 0, render_template("running: {n}", n="running")),
        render_template("not succeeded: {n}", n="not_succeeded"),
    )
    header = render_template("[site {site}] {day}", site="site_id", day="run_day")
    message = concat_ws(
        "\n",
        header,
        schedule_line,
        counts_line,
        lit("Flows that need attention:"),
        "failed_flows",
    )
    return (
        health.filter("alert")
        .select(
            "site_id",
            "run_day",
            *OUTCOMES,
            "failed_flows",
            "expected_flows",
            message.alias("message"),
        )
        .withColumn("payload", chat_payload("message"))
    )


def day_outcomes(runs: DataFrame, key_col: str, timezone: str = "UTC") -> DataFrame:
    """Count runs per site, day and ``key_col``, with outcome 'succeeded' if any succeeded, else 'not_succeeded'."""
    any_success = count_if(col("status") == SUCCEEDED) > 0
    return (
        started_runs(runs, timezone)
        .groupBy("site_id", "run_day", key_col)
        .agg(
            count("*").alias("runs"),
            when(any_success, "succeeded").otherwise("not_succeeded").alias("outcome"),
        )
    )


def failed_projects(runs: DataFrame) -> DataFrame:
    """Return the projects whose latest run across all flows neither succeeded nor is still running."""
    latest_runs = latest_by(
        runs.select(*PROJECT_KEY, *RUN_ORDER, "status"), PROJECT_KEY, RUN_ORDER
    )
    return latest_runs.filter(status_outcome(col("status")) == "not_succeeded").select(
        *PROJECT_KEY
    )


def get_recent_runs(runs: DataFrame, flows: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most recently started runs of each given flow, with their ``run_rank``."""
    newest_first = [desc_nulls_last(name) for name in RUN_ORDER]
    return top_n(
        filter_by_keys(runs, flows.select(*FLOW_KEY)),
        FLOW_KEY,
        newest_first,
        n,
        "run_rank",
    )


def with_readable_times(runs: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Replace the epoch submit, start and end times with formatted timestamps in ``timezone``."""
    return runs.withColumns(
        {
            "submit_time": readable(col("submit_time"), timezone),
            "start_time": readable(col("start_time"), timezone),
            "end_time": readable_end(col("end_time"), timezone),
        }
    )
