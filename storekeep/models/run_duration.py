"""Predict the duration of a newly submitted run.

Log duration is modelled as a per-flow level plus effects shared by all flows: time of day, weekend and a
long-term trend. The shared effects are fitted on deviations from each flow's means, so a flow that only runs at
night does not bias the night-time effect.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from storekeep.functions.numbers import integer_divide
from storekeep.functions.statuses import SUCCEEDED
from storekeep.functions.times import DAY_MS, MINUTE_MS
from storekeep.models.flow_model import (
    INTERCEPT,
    FlowModel,
    calendar_features,
    fit_weights,
    flow_key,
    weighted_sum,
)
from storekeep.workspace import materialize

# Logarithms are summed as decimals so that the result does not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(18,6)"

_DEFAULT_DURATION_MS = 10 * MINUTE_MS
_MAX_DURATION_MS = 1000 * 365 * DAY_MS


def get_runs_with_duration(runs: DataFrame) -> DataFrame:
    """Return the successful runs with valid timestamps, each with its duration as ``actual_ms``."""
    start = col("start_time")
    end = col("end_time")
    is_valid = (
        (col("status") == SUCCEEDED)
        & (col("submit_time") >= 0)
        & (start >= 0)
        & (end > start)
    )
    return runs.filter(is_valid).select(
        flow_key(), "exec_id", "submit_time", (end - start).alias("actual_ms")
    )


def _features() -> dict[str, Column]:
    return calendar_features(col("submit_time")) | {
        "day": integer_divide(col("submit_time"), DAY_MS)
    }


def _subtract_flow_mean(value: Column) -> Column:
    flow_window = Window.partitionBy("flow_key")
    return value - F.sum(value * col("runs")).over(flow_window).cast("double") / F.sum(
        "runs"
    ).over(flow_window)


class DurationModel(FlowModel):
    """A flow's level is its log duration excluding the shared effects. The baseline is the median duration."""

    @classmethod
    def train(cls, training_df: DataFrame) -> Self:
        """Train on :func:`get_runs_with_duration`, pre-aggregated to at most eight rows per flow per day."""
        features = _features()
        aggregated_df = materialize(
            training_df.groupBy(
                "flow_key", *(value.alias(name) for name, value in features.items())
            ).agg(
                count("*").alias("runs"),
                avg(log("actual_ms").cast(_EXACT_DECIMAL_TYPE))
                .cast(_EXACT_DECIMAL_TYPE)
                .alias("label"),
            )
        )
        median = training_df.agg(percentile_approx("actual_ms", 0.5)).first()[0]

        effects = {}
        if median is not None:
            deviations = {
                name: _subtract_flow_mean(col(name)) for name in [*features, "label"]
            }
            effects = fit_weights(
                aggregated_df.withColumns(deviations), list(features), "gaussian"
            ) | {INTERCEPT: 0.0}
        residual = (col("label") - weighted_sum(effects)).cast(_EXACT_DECIMAL_TYPE)
        levels = materialize(
            aggregated_df.groupBy("flow_key").agg(
                (F.sum(residual * col("runs")).cast("double") / F.sum("runs")).alias(
                    "level"
                )
            )
        )
        default_level = coalesce(
            avg(col("level").cast(_EXACT_DECIMAL_TYPE)).cast("double"),
            log(lit(_DEFAULT_DURATION_MS)),
        )
        return cls(
            levels,
            effects | {"level": 1.0},
            levels.agg(default_level).first()[0],
            median or _DEFAULT_DURATION_MS,
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to each run, using only its ``flow_key`` and ``submit_time``."""
        predicted_ms = greatest(
            lit(1.0), least(exp("score"), lit(float(_MAX_DURATION_MS)))
        )
        scored_df = self.with_score(runs.withColumns(_features()))
        return scored_df.select(*runs.columns, predicted_ms.alias("predicted_ms"))

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return the mean absolute log ratio of predicted to actual duration, for the model and the baseline."""
        return predictions.agg(
            count("actual_ms").alias("runs"),
            avg(F.abs(log(col("predicted_ms") / col("actual_ms")))).alias(
                "model_error"
            ),
            avg(F.abs(log(self.baseline / col("actual_ms")))).alias("baseline_error"),
        )
