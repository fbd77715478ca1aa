"""Helpers for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="storekeep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/storekeep/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, for plans that reuse it or need stable rows and partitioning."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use instead of :func:`materialize` in iterative jobs.

    A checkpoint inherits its plan's size estimate, which joins inflate with each iteration. Reading from
    Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_and_sum(
    rows: DataFrame,
    amount: Column,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum ``amount`` in the same pass. Task retries may overcount but never undercount."""
    observation = Observation()
    materialized = store(
        rows.observe(observation, F.sum(amount.cast("bigint")).alias("total"))
    )
    return materialized, observation.get["total"] or 0


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small config or metadata DataFrame that can be evaluated without a Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows, strict=True))
    if not columns:
        return (
            spark.range(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in fields))
            .limit(0)
        )
    return spark.createDataFrame(pa.table(columns, names=fields.names), fields)
