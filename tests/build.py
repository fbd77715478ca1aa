"""Test helpers for building small inputs and collecting results."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storekeep.sources.jdbc import SETTING_PREFIX, Connection, JdbcDatabase
from storekeep.sources.tables import SCHEMAS
from storekeep.sources.versioned import VersionedTable


def _to_arrow_table(ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a table name or DDL string. Omitted fields are null."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def make_data_dir(folder: Path, **tables) -> str:
    """Write the given tables to a data directory, creating all other tables empty, and return its path."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the current version of a job's output table."""
    return VersionedTable(spark, f"{out_dir}/{name}").read()


def evaluate_expression(
    spark: SparkSession, column_fn, inputs, data_type: str = "string"
) -> dict:
    """Apply a column function to each input and return a mapping from input to result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(col("value"))).collect())


def read_document(folder: str, site_id: int) -> str:
    """Read a site's document by concatenating its part files in order."""
    return "".join(
        part.read_bytes().decode()
        for part in sorted(Path(folder, f"site_id={site_id}").glob("part-*"))
    )


def create_embedded_database(spark: SparkSession, name: str) -> JdbcDatabase:
    """Create an in-memory Derby database under the given connection name. It runs in-process and opens no port."""
    spark.conf.set(
        f"{SETTING_PREFIX}.{name}.url",
        Connection.to("derby", f"memory:{uuid.uuid4().hex}").url,
    )
    return JdbcDatabase.named(spark, name, connections=4)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
