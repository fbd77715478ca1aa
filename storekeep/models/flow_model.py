"""The base class for run models: a per-flow level, plus a few weights shared by all flows."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, xxhash64

from storekeep.functions.numbers import integer_divide
from storekeep.functions.times import DAY_MS, HOUR_MS
from storekeep.operators.runs import FLOW_KEY
from storekeep.operators.skew import balanced_join
from storekeep.sources.files import SharedPath
from storekeep.sources.versioned import VersionedFolder

INTERCEPT = "intercept"

_BAND_HOURS = 3
# Much coarser than the floating-point error from summation order, so the same input gives the same model.
_WEIGHT_DECIMALS = 5


@dataclass(frozen=True)
class FlowModel:
    """A linear model with one ``level`` per ``flow_key``. ``levels`` grows with the flows, so it stays a DataFrame.

    Unseen flows get ``default_level``. ``baseline`` is the constant prediction to evaluate the model against.
    """

    levels: DataFrame
    weights: Mapping[str, float]
    default_level: float
    baseline: float

    def save(self, folder: str) -> Self:
        """Save the model as a new version in the folder, and return the reloaded model."""
        spark = self.levels.sparkSession

        def write_model(version_path: str) -> None:
            self.levels.write.parquet(f"{version_path}/levels")
            constants = {
                "weights": self.weights,
                "default_level": self.default_level,
                "baseline": self.baseline,
            }
            SharedPath(spark, version_path).create_text(
                "constants.json", json.dumps(constants)
            )

        VersionedFolder(spark, folder).publish_files(write_model)
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from a folder."""
        version_path = VersionedFolder(spark, folder).current_folder()
        schema = "flow_key bigint, level double"
        constants = json.loads(
            SharedPath(spark, version_path).read_text("constants.json")
        )
        return cls(
            spark.read.schema(schema).parquet(f"{version_path}/levels"), **constants
        )

    def with_score(self, runs: DataFrame) -> DataFrame:
        """Add ``score``: the weighted sum of the flow's level and the run's feature columns."""
        with_levels = balanced_join(runs, self.levels, ["flow_key"], "left").fillna(
            self.default_level, ["level"]
        )
        return with_levels.withColumn("score", weighted_sum(self.weights))


def flow_key() -> Column:
    """Hash the flow's key columns to eight bytes to avoid shuffling names. Colliding flows would share a level."""
    return xxhash64(*FLOW_KEY).alias("flow_key")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the intercept plus the sum of each named column times its weight."""
    terms = (
        col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, lit(weights.get(INTERCEPT, 0.0)))


def calendar_features(submit_ms: Column) -> dict[str, Column]:
    """Return 0/1 indicators for the weekend and for each three-hour bucket of the UTC day except the first."""
    bucket = integer_divide(submit_ms % DAY_MS, _BAND_HOURS * HOUR_MS)
    # Day 0 of the epoch was a Thursday.
    flags = {"weekend": (integer_divide(submit_ms, DAY_MS) % 7).isin(2, 3)}
    flags |= {
        f"from_hour_{index * _BAND_HOURS}": bucket == index
        for index in range(1, 24 // _BAND_HOURS)
    }
    return {name: flag.cast("int") for name, flag in flags.items()}


def fit_weights(
    aggregated_df: DataFrame, feature_cols: Sequence[str], family: str
) -> dict[str, float]:
    """Fit a lightly regularised linear model to pre-aggregated rows, each a mean ``label`` weighted by ``runs``."""
    features_df = aggregated_df.withColumn(
        "features", array_to_vector(array(*feature_cols).cast("array<double>"))
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="runs", regParam=1e-3
    ).fit(features_df)
    weights = zip(
        [INTERCEPT, *feature_cols], [model.intercept, *model.coefficients], strict=True
    )
    return {name: round(float(weight), _WEIGHT_DECIMALS) for name, weight in weights}
