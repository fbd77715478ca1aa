"""Cluster failed jobs by failure cause, using the full text of their logs.

Each log is split into three bags of words: error lines, stack traces and everything else. Each bag is scaled to
a fixed norm, so that a hundred kilobytes of progress lines cannot outweigh one error. K-means is then run with
more clusters than expected causes, and clusters with similar centres are merged. A log that is far from every
centre is flagged as an outlier instead of being assigned another log's cause.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unwrap_udt,
    when,
    zeroifnull,
)

from storekeep.functions.statuses import SUCCEEDED
from storekeep.operators.job_logs import (
    JOB,
    extract_error_messages,
    get_latest_logs,
    normalize_error_message,
)
from storekeep.operators.runs import FLOW_KEY
from storekeep.operators.skew import filter_by_keys
from storekeep.sources.files import SharedPath
from storekeep.sources.versioned import VersionedFolder
from storekeep.workspace import materialize, create_small_df

# The bag-of-words columns, with the L2 norm that each is scaled to.
_BAG_WEIGHTS = {"error_words": 1.0, "trace_words": 0.3, "other_words": 0.15}
_HASH_WIDTH = 2048

# Centres with at least this cosine similarity share about two thirds of their error words, and count as one cause.
_SAME_CAUSE_THRESHOLD = 0.65

_TRACE_LINE = r"(?dm)^\t(.*)"


def failed_jobs(job_logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the jobs of unsuccessful runs whose latest log has an error or a stack trace, with that log's words.

    ``first_error`` is the normalised first error line, falling back to the first stack trace line.
    """
    unsuccessful_runs = runs.filter(~col("status").eqNullSafe(SUCCEEDED)).select(
        "exec_id", *FLOW_KEY
    )
    text, job_id = col("log_text"), col("job_id")

    def tokenize(lines: Column) -> Column:
        return array_distinct(
            regexp_extract_all(
                lower(replace(lines, job_id, lit(" "))), lit(r"\p{L}+"), 0
            )
        )

    return (
        get_latest_logs(filter_by_keys(job_logs, unsuccessful_runs.select("exec_id")))
        .withColumns(
            {
                "errors": extract_error_messages(text),
                "trace": regexp_extract_all(text, lit(_TRACE_LINE)),
            }
        )
        .filter(size("errors") + size("trace") > 0)
        .withColumns(
            {
                "error_words": tokenize(array_join("errors", " ")),
                "trace_words": tokenize(array_join("trace", " ")),
            }
        )
        .withColumn(
            "other_words",
            array_except(tokenize(text), concat("error_words", "trace_words")),
        )
        .select(
            *JOB,
            normalize_error_message(get(concat("errors", "trace"), 0), job_id).alias(
                "first_error"
            ),
            *_BAG_WEIGHTS,
        )
        .join(unsuccessful_runs, "exec_id")
    )


def _with_features(jobs: DataFrame) -> DataFrame:
    stages = []
    for bag in _BAG_WEIGHTS:
        stages.append(
            HashingTF(
                inputCol=bag,
                outputCol=f"{bag}_hashed",
                numFeatures=_HASH_WIDTH,
                binary=True,
            )
        )
        stages.append(Normalizer(inputCol=f"{bag}_hashed", outputCol=f"{bag}_unit"))
    scale = Vectors.dense(
        [weight for weight in _BAG_WEIGHTS.values() for _ in range(_HASH_WIDTH)]
    )
    stages.append(
        VectorAssembler(
            inputCols=[f"{bag}_unit" for bag in _BAG_WEIGHTS], outputCol="bags"
        )
    )
    stages.append(
        ElementwiseProduct(inputCol="bags", outputCol="features", scalingVec=scale)
    )
    return PipelineModel(stages).transform(jobs).select(*jobs.columns, "features")


def _cosine_similarity(vector_col: str, unit_col: str) -> Column:
    """Return the cosine similarity of a sparse or dense vector and a unit-norm array, or 0 for a zero vector."""
    vector = unwrap_udt(vector_col)

    def sum_terms(term_fn: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            transform(vector["values"], term_fn),
            lit(0.0),
            lambda acc, value: acc + value,
        )

    dot_product = sum_terms(
        lambda value, i: value * get(unit_col, coalesce(get(vector["indices"], i), i))
    )
    return zeroifnull(
        try_divide(dot_product, sqrt(sum_terms(lambda value, _: value * value)))
    )


def _group_similar_centres(model: KMeansModel) -> list[int]:
    """Return, for each centre, the lowest centre index in its connected component of the similarity graph."""
    centres = np.array(model.clusterCenters())
    norms = np.linalg.norm(centres, axis=1)
    adjacency = (
        centres @ centres.T > _SAME_CAUSE_THRESHOLD * np.outer(norms, norms)
    ) | np.eye(len(centres), dtype=bool)
    return np.linalg.matrix_power(adjacency, len(centres)).argmax(axis=1).tolist()


@dataclass(frozen=True)
class LogClusters:
    """Cluster centres and the failure cause of each. There are none if the training data had no failed jobs."""

    centres: KMeansModel | None
    causes: list[str | None]

    @classmethod
    def train(cls, jobs: DataFrame, num_clusters: int, seed: int = 7) -> Self:
        """Train on :func:`failed_jobs`. Logs with the same words are deduplicated into one weighted point."""
        distinct_logs = jobs.groupBy(
            "first_error", *(sort_array(bag).alias(bag) for bag in _BAG_WEIGHTS)
        ).count()
        points = materialize(
            _with_features(distinct_logs).select("first_error", "count", "features")
        )
        if points.isEmpty():
            return cls(None, [])
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=10, tol=0.01, weightCol="count"
        ).fit(points)
        groups = _group_similar_centres(model)
        top_error_by_group = dict(
            model.transform(points)
            .groupBy(get(lit(groups), col("prediction")).alias("group"), "first_error")
            .agg(F.sum("count").alias("jobs"))
            .groupBy("group")
            .agg(min_by("first_error", struct(-col("jobs"), "first_error")))
            .collect()
        )
        return cls(model, [top_error_by_group.get(group) for group in groups])

    def assign(self, jobs: DataFrame) -> DataFrame:
        """Assign each row of :func:`failed_jobs` a ``cluster_id``, a ``cause`` and a cosine ``distance`` to its centre.

        An ``outlier`` belongs to no cluster, and its cause is its own first error.
        """
        cause, distance = lit(None).cast("string"), lit(1.0)
        if self.centres is not None:
            unit_vecs = [
                (centre / (np.linalg.norm(centre) or 1)).tolist()
                for centre in self.centres.clusterCenters()
            ]
            directions = create_small_df(
                jobs.sparkSession,
                enumerate(unit_vecs),
                "prediction int, direction array<double>",
            )
            jobs = self.centres.transform(_with_features(jobs)).join(
                broadcast(directions), "prediction"
            )
            cause, distance = get(
                lit(self.causes), col("prediction")
            ), 1 - _cosine_similarity("features", "direction")
        known_causes = lit(
            sorted({cause for cause in self.causes if cause is not None})
        ).cast("array<string>")
        is_outlier = cause.isNull() | (col("distance") > 1 - _SAME_CAUSE_THRESHOLD)
        return jobs.withColumn("distance", F.round(distance, 6)).select(
            *JOB,
            *FLOW_KEY,
            when(~is_outlier, array_position(known_causes, cause))
            .cast("int")
            .alias("cluster_id"),
            when(is_outlier, col("first_error")).otherwise(cause).alias("cause"),
            "first_error",
            "distance",
            is_outlier.alias("outlier"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in the folder."""

        def write_model(version_path: str) -> None:
            SharedPath(spark, version_path).create_text(
                "causes.json", json.dumps(self.causes)
            )
            if self.centres is not None:
                self.centres.save(f"{version_path}/centres")

        VersionedFolder(spark, folder).publish_files(write_model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model version from a folder."""
        version_path = VersionedFolder(spark, folder).current_folder()
        causes = json.loads(SharedPath(spark, version_path).read_text("causes.json"))
        return cls(
            KMeansModel.load(f"{version_path}/centres") if causes else None, causes
        )
