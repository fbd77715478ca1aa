"""Training jobs for the run failure, run duration and log clustering models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storekeep.functions.times import midnight_ms
from storekeep.models.log_clusters import LogClusters, failed_jobs
from storekeep.models.run_duration import DurationModel, get_runs_with_duration
from storekeep.models.run_failure import FailureModel, get_submission_history
from storekeep.plans.defaults import HOLDOUT_START
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table, read_tables
from storekeep.workspace import materialize


def run_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    out_dir: str | None = None
) -> DataFrame:
    """Train a failure probability model and score the finished runs submitted on or after ``holdout_start``.

    The model is saved as ``failure_model``, and ``failure_model_errors`` compares it with a constant baseline.
    """
    labeled_df = materialize(
        get_submission_history(read_table(spark, data_dir, "execution_flows")).dropna(
            subset=["failed"]
        )
    )
    is_training = col("submit_time") < midnight_ms(holdout_start)
    output = JobOutput(spark, out_dir)
    model = FailureModel.train(labeled_df.filter(is_training)).save(
        output.path("failure_model")
    )
    predictions_df = materialize(model.predict(labeled_df.filter(~is_training)))
    output.publish("failure_model_errors", model.errors(predictions_df))
    return predictions_df


def run_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_start: date = HOLDOUT_START,
    out_dir: str | None = None
) -> DataFrame:
    """Train a run duration model and score the successful runs submitted on or after ``holdout_start``.

    The model is saved as ``duration_model``, and ``duration_model_errors`` compares it with a constant baseline.
    """
    labeled_df = get_runs_with_duration(read_table(spark, data_dir, "execution_flows"))
    is_training = col("submit_time") < midnight_ms(holdout_start)
    output = JobOutput(spark, out_dir)
    model = DurationModel.train(labeled_df.filter(is_training)).save(
        output.path("duration_model")
    )
    predictions_df = model.predict(labeled_df.filter(~is_training)).select(
        "exec_id", "actual_ms", "predicted_ms"
    )
    output.publish("duration_model_errors", model.errors(predictions_df))
    return predictions_df


def log_failure_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 32,
    out_dir: str | None = None
) -> DataFrame:
    """Cluster failed jobs by their full log text into at most ``clusters`` failure causes.

    Each row includes the job's ``first_error`` and a ``cause``, the most frequent error in its cluster. A job that
    fits no cluster is flagged as an ``outlier`` and uses its own error as the cause; increase ``clusters`` if
    there are many outliers. The model is saved as ``log_clusters``.
    """
    failed_jobs_df = materialize(
        failed_jobs(*read_tables(spark, data_dir, "job_logs", "execution_flows"))
    )
    model = LogClusters.train(failed_jobs_df, clusters)
    model.save(spark, JobOutput(spark, out_dir).path("log_clusters"))
    return model.assign(failed_jobs_df)
