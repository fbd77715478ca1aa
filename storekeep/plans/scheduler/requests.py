"""Jobs that handle project requests for recent runs, job logs and flow starts.

Requests are read from a list in ``name_lists`` by default. If ``project`` is given, a job handles only that
project, at ``site_id`` if specified or at every site otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storekeep.functions.text import WHITESPACE, is_non_empty
from storekeep.operators import job_logs, projects, runs
from storekeep.operators.name_lists import listed_requests
from storekeep.operators.replies import captured_on
from storekeep.operators.runs import FLOW_KEY, PROJECT_KEY
from storekeep.plans.defaults import BUSINESS_DAY
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables
from storekeep.workspace import materialize, create_small_df


def _build_requests(
    spark: SparkSession,
    data_dir: str,
    list_name: str,
    site_id: int | None,
    project: str | None,
    job: str = "",
) -> DataFrame:
    if project is None:
        requests_df = listed_requests(
            read_table(spark, data_dir, "name_lists"), list_name
        )
        return (
            requests_df
            if site_id is None
            else requests_df.filter(col("site_id") == site_id)
        )
    if site_id is None:
        sites_df = (
            read_table(spark, data_dir, "scheduler_replies")
            .select("site_id")
            .distinct()
        )
    else:
        sites_df = create_small_df(spark, [(site_id,)], "site_id bigint")
    return sites_df.withColumns(
        {
            "project_name": lit(project.strip(WHITESPACE)),
            "job_id": lit(job.strip(WHITESPACE)),
        }
    )


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str | None = None,
    site_id: int | None = None,
    count: int = 5,
    zone: str = "UTC",
    out_dir: str | None = None,
) -> DataFrame:
    """List the most recent runs of each requested project's flow, with human-readable timestamps.

    Requests with no matching flow are written to ``requests_without_flow``.
    """
    replies_df, runs_df = read_tables(
        spark, data_dir, "scheduler_replies", "execution_flows"
    )
    requests_df = (
        _build_requests(spark, data_dir, "run_request", site_id, project)
        .select(*PROJECT_KEY)
        .distinct()
    )
    flows_df = materialize(
        requests_df.join(
            projects.project_facts(replies_df, "flows"), list(PROJECT_KEY), "left"
        ).select(*FLOW_KEY)
    )
    JobOutput(spark, out_dir).publish(
        "requests_without_flow",
        flows_df.filter(col("flow_id").isNull()).select(*PROJECT_KEY),
    )
    output_columns = [
        "run_rank",
        "flow_id",
        "exec_id",
        "status",
        "submit_user",
        "submit_time",
        "start_time",
        "end_time",
    ]
    return runs.with_readable_times(
        runs.get_recent_runs(runs_df, flows_df, count), zone
    ).select(*PROJECT_KEY, *output_columns)


def last_run_job_log(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str | None = None,
    job: str | None = None,
    site_id: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each requested job's log from its flow's latest run, or the reason it is unavailable.

    Jobs not found in the flow are written to ``unknown_jobs``, along with the flow's valid job IDs.
    """
    if (project is None) != (job is None):
        raise ValueError("name both a project and a job, or neither")
    requests_df = _build_requests(
        spark, data_dir, "log_request", site_id, project, job or ""
    )
    results_df = job_logs.requested_logs(
        requests_df,
        *read_tables(
            spark, data_dir, "scheduler_replies", "execution_flows", "job_logs"
        ),
    )
    unknown_jobs_df = results_df.filter(col("outcome") == "unknown_job").select(
        *FLOW_KEY, "job_id", "job_ids"
    )
    JobOutput(spark, out_dir).publish("unknown_jobs", unknown_jobs_df)
    return results_df.drop("job_ids")


def flow_start_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str | None = None,
    site_id: int | None = None,
    day: date = BUSINESS_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Resolve flow start requests against the projects listed on ``day``.

    Each known project with a flow gets one row in ``start_orders``, and unknown project names are written to
    ``unknown_projects``. No scheduler is contacted.
    """
    requests_df = _build_requests(spark, data_dir, "run_request", site_id, project)
    replies_df = captured_on(read_table(spark, data_dir, "scheduler_replies"), day)
    resolved_df = materialize(projects.resolve_requests(requests_df, replies_df))
    output = JobOutput(spark, out_dir)
    output.publish(
        "start_orders", resolved_df.filter(is_non_empty("flow_id")).select(*FLOW_KEY)
    )
    output.publish(
        "unknown_projects",
        resolved_df.filter(~col("known")).select(*PROJECT_KEY, "requests"),
    )
    return resolved_df
