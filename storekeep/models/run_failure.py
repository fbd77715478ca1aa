"""Predict the failure probability of a newly submitted run.

A logistic regression uses the flow's smoothed failure rate, the outcome of its last finished run and the submission
time. It is fitted on counts per feature combination, so the cost of an iteration does not grow with the history.
"""

import math
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    when,
    zeroifnull,
)

from storekeep.functions.numbers import integer_divide
from storekeep.functions.statuses import FAILED, KILLED, SUCCEEDED
from storekeep.functions.times import MINUTE_MS
from storekeep.models.flow_model import (
    FlowModel,
    calendar_features,
    fit_weights,
    flow_key,
)
from storekeep.operators.ordering import forward_fill
from storekeep.operators.skew import balanced_join
from storekeep.workspace import materialize

# The pseudo-count of runs used to smooth a flow's failure rate towards the overall rate.
_PRIOR_RUNS = 8


def get_submission_history(runs: DataFrame, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Return each submitted run with ``previous_failed``, the outcome of its flow's last run to end before submission.

    ``failed`` is the run's own outcome, and is null unless it succeeded, failed or was killed.
    """
    failed = when(
        col("status").isin(SUCCEEDED, KILLED, FAILED), col("status") != SUCCEEDED
    )
    # Skip the end event of a run recorded as ending before its submission: it would leak the run's own label.
    has_valid_end = failed.isNotNull() & (col("end_time") >= col("submit_time"))
    events = (
        runs.filter(col("submit_time") >= 0)
        .withColumn(
            "is_end",
            explode(when(has_valid_end, lit([False, True])).otherwise(lit([False]))),
        )
        .select(
            flow_key(),
            "exec_id",
            "is_end",
            when(col("is_end"), col("end_time"))
            .otherwise(col("submit_time"))
            .alias("at"),
            failed.alias("failed"),
            when(col("is_end"), failed).alias("previous_failed"),
        )
    )
    order_cols = ["at", "is_end", "exec_id"]
    return (
        forward_fill(
            events,
            ["flow_key"],
            integer_divide(col("at"), bucket_ms),
            order_cols,
            "previous_failed",
        )
        .filter(~col("is_end"))
        .select(
            "flow_key",
            "exec_id",
            col("at").alias("submit_time"),
            "previous_failed",
            "failed",
        )
    )


def _features() -> dict[str, Column]:
    previous = col("previous_failed")
    history = {
        "after_failure": previous.eqNullSafe(True).cast("int"),
        "first_run": previous.isNull().cast("int"),
    }
    return history | calendar_features(col("submit_time"))


class FailureModel(FlowModel):
    """A flow's level is the log odds of its smoothed failure rate. The baseline is the overall failure rate."""

    @classmethod
    def train(cls, training_df: DataFrame) -> Self:
        """Train on the rows of :func:`get_submission_history` that have an outcome."""
        labelled_df = training_df.filter(col("failed").isNotNull())
        flow_counts = materialize(
            labelled_df.groupBy("flow_key").agg(
                count("*").alias("seen"), count_if("failed").alias("bad")
            )
        )
        total_runs, total_failures = flow_counts.agg(
            zeroifnull(F.sum("seen")), zeroifnull(F.sum("bad"))
        ).first()
        prior = (total_failures + 0.5) / (total_runs + 1)

        def log_odds(failures: Column, runs: Column) -> Column:
            return log(
                (failures + _PRIOR_RUNS * prior)
                / (runs - failures + _PRIOR_RUNS * (1 - prior))
            )

        weights = {"level": 1.0}
        if 0 < total_failures < total_runs:
            # Leave-one-out encoding: exclude each run from its own flow's rate, as at prediction time.
            label = col("failed").cast("int")
            features = _features() | {
                "level": F.round(log_odds(col("bad") - label, col("seen") - 1), 1)
            }
            aggregated_df = (
                balanced_join(labelled_df, flow_counts, ["flow_key"])
                .groupBy(*(value.alias(name) for name, value in features.items()))
                .agg(count("*").alias("runs"), avg(label).alias("label"))
            )
            weights = fit_weights(
                materialize(aggregated_df), list(features), "binomial"
            )
        levels = flow_counts.select(
            "flow_key", log_odds(col("bad"), col("seen")).alias("level")
        )
        return cls(
            levels,
            weights,
            math.log(prior / (1 - prior)),
            total_failures / total_runs if total_runs else prior,
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Return ``exec_id``, ``failed`` and ``failure_probability`` for each row of :func:`get_submission_history`."""
        scored_df = self.with_score(runs.withColumns(_features()))
        return scored_df.select(
            "exec_id",
            "failed",
            (1 / (1 + exp(-col("score")))).alias("failure_probability"),
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return the mean squared error (Brier score) for the model and the baseline."""
        label = col("failed").cast("int")
        return predictions.agg(
            count("failed").alias("runs"),
            avg((col("failure_probability") - label) ** 2).alias("model_error"),
            avg((self.baseline - label) ** 2).alias("baseline_error"),
        )
