"""Look up requested job logs and aggregate recurring errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    when,
)

from storekeep.operators.projects import project_facts
from storekeep.operators.runs import FLOW_KEY, PROJECT_KEY, get_recent_runs
from storekeep.operators.skew import balanced_join, filter_by_keys
from storekeep.workspace import materialize

JOB = ("exec_id", "job_id")

# A log line has a 19-character timestamp, a level and a message. It ends at LF, CRLF or the end of the log.
_ERROR_LINE = r"(?dm)^.{19} ERROR - (.*?)(?:\r?\n|\z)"


def get_latest_logs(job_logs: DataFrame) -> DataFrame:
    """Return the most recently fetched log text for each job. Earlier fetches may be incomplete."""
    fetches = job_logs.filter(col("log_text").isNotNull()).groupBy(*JOB)
    return fetches.agg(
        F.max(struct("fetched_at", "log_text"))["log_text"].alias("log_text")
    )


def requested_logs(
    requests: DataFrame, responses: DataFrame, runs: DataFrame, job_logs: DataFrame
) -> DataFrame:
    """Return the full log of each requested project and job, from the latest run of the project's flow.

    ``outcome`` is 'ok' or the first failed lookup: 'no_flow', 'unknown_job', 'no_run' or 'no_log'.
    ``job_ids`` lists the flow's jobs. Runs and logs are filtered to the requested ones before any shuffle.
    """
    requested_jobs = requests.select(*PROJECT_KEY, "job_id").dropna().distinct()
    in_flow = coalesce(array_contains("job_ids", col("job_id")), lit(False))
    resolved = materialize(
        balanced_join(
            requested_jobs,
            project_facts(responses, "flows", "graph"),
            PROJECT_KEY,
            "left",
        ).select(*FLOW_KEY, "job_id", "job_ids", in_flow.alias("in_flow"))
    )
    latest_runs = get_recent_runs(runs, resolved.filter("in_flow"), 1).select(
        *FLOW_KEY, "exec_id"
    )
    job_exec_id = when(col("in_flow"), col("exec_id"))
    job_runs = materialize(
        balanced_join(resolved, latest_runs, FLOW_KEY, "left").withColumn(
            "exec_id", job_exec_id
        )
    )
    latest_logs = get_latest_logs(filter_by_keys(job_logs, job_runs.select(*JOB)))
    has_run = col("exec_id").isNotNull()
    with_logs = (
        job_runs.filter(has_run)
        .join(latest_logs, list(JOB), "left")
        .withColumn("outcome", when(col("log_text").isNull(), "no_log").otherwise("ok"))
    )
    error_code = (
        when(col("flow_id").isNull(), "no_flow")
        .when(~col("in_flow"), "unknown_job")
        .otherwise("no_run")
    )
    result = with_logs.unionByName(
        job_runs.filter(~has_run).withColumn("outcome", error_code),
        allowMissingColumns=True,
    )
    return result.select(
        *PROJECT_KEY, "job_id", "outcome", "flow_id", "exec_id", "log_text", "job_ids"
    )


def extract_error_messages(log_text: Column) -> Column:
    """Extract the messages from a log's ERROR lines, in order."""
    return when(
        log_text.contains(" ERROR - "), regexp_extract_all(log_text, lit(_ERROR_LINE))
    ).otherwise(array())


def normalize_error_message(message: Column, job_id: Column) -> Column:
    """Mask the variable parts of a message, replacing the job name with ``<job>`` and numbers with ``#``."""
    return regexp_replace(replace(message, job_id, lit("<job>")), "[0-9]+", "#")


def error_signatures(job_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the line, run and flow counts and the latest affected run for each site and error signature.

    The counts are rolled up from runs to flows to sites, so that each distinct count is a plain sum.
    """
    errors_per_run = (
        get_latest_logs(job_logs)
        .select(*JOB, explode(extract_error_messages(col("log_text"))).alias("message"))
        .groupBy(
            "exec_id",
            normalize_error_message(col("message"), col("job_id")).alias("signature"),
        )
        .agg(count("*").alias("error_lines"))
    )
    line_sum = F.sum("error_lines").alias("error_lines")
    return (
        errors_per_run.join(runs.select("exec_id", *FLOW_KEY), "exec_id")
        .groupBy(*FLOW_KEY, "signature")
        .agg(line_sum, count("*").alias("runs"), F.max("exec_id").alias("exec_id"))
        .groupBy("site_id", "signature")
        .agg(
            line_sum,
            F.sum("runs").alias("runs"),
            count("*").alias("flows"),
            F.max("exec_id").alias("last_exec_id"),
        )
    )
