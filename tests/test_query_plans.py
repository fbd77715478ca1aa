"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from storekeep.plans.registry import JOBS


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_job(job: str) -> str:
        JOBS[job](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_project_dimension_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of("scheduled_projects")
    assert (
        len(re.findall(r"\) Scan parquet", plan))
        == len(re.findall(r"\) Exchange", plan))
        == 1
    )
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["recent_runs", "lock_hotspots", "frequent_statements"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job", ["stalled_tables", "column_comment_suggestions", "statement_table_usage"]
)
def test_building_lookup_plan_triggers_no_spark_jobs(spark, tiny_dir, job):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    JOBS[job](spark, tiny_dir)
    assert scheduler.numTotalJobs() == initial_job_count


def test_frequent_statements_scans_input_once(spark, tiny_dir):
    result_df = JOBS["frequent_statements"](spark, tiny_dir)
    result_df.collect()
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
        .count("FileScan")
        == 1
    )
