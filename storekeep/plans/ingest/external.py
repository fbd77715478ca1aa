"""Jobs that read from and write to live databases over JDBC.

Each database is identified by a connection name and configured through the session settings
``spark.storekeep.jdbc.<name>.url``, ``.user``, ``.password`` and any other options under that prefix, so
credentials are never passed as arguments.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators.conversion import ErrorLimits
from storekeep.plans.ingest.copies import ingest_snapshot, reconcile, replicate
from storekeep.sources.jdbc import CONNECTIONS, JdbcDatabase
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_table
from storekeep.sources.warehouse import Warehouse


def read_database(
    spark: SparkSession,
    *,
    source: str,
    table: str | None = None,
    sql: str | None = None,
    split_by: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Read a table or query result from a relational database over parallel connections."""
    if (table is None) == (sql is None):
        raise ValueError("give either a table or SQL text")
    database = JdbcDatabase.named(spark, source, connections)
    return (
        database.read(table, split_by) if sql is None else database.query(sql, split_by)
    )


def load_database(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str,
    table: str,
    replace: bool = False,
    batch_id: str | None = None,
) -> DataFrame:
    """Load a table from ``data_dir`` into the database table of the same name, appending or overwriting.

    Passing a ``batch_id``, such as the date, makes the append idempotent.
    """
    database = JdbcDatabase.named(spark, target)
    df = read_table(spark, data_dir, table)
    if replace:
        database.replace(table, df)
    else:
        database.append(table, df, batch_id)
    return database.read(table)


def ingest_database(
    spark: SparkSession,
    *,
    source: str,
    location: str,
    load_time: datetime,
    database: str | None = None,
    deny: Sequence[str] = (),
    zone: str = "UTC",
    connections: int = CONNECTIONS,
    split_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest a daily snapshot of a relational database into the raw layer, skipping tables on the denylist."""
    source_db = JdbcDatabase.named(spark, source, connections, split_columns)
    return ingest_snapshot(
        source_db, Warehouse(spark, location, database), deny, load_time, zone=zone
    )


def replicate_database(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    max_bad_records: int = ErrorLimits.records,
    max_bad_share: float = ErrorLimits.share,
    connections: int = CONNECTIONS,
    split_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replicate every source table to the target database, overwriting the table of the same name."""
    return replicate(
        JdbcDatabase.named(spark, source, connections, split_columns),
        JdbcDatabase.named(spark, target, connections, split_columns),
        ErrorLimits(max_bad_records, max_bad_share),
    )


def reconcile_database(
    spark: SparkSession,
    *,
    source: str,
    replica: str,
    connections: int = CONNECTIONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare a replica with its source row by row, and write the differences and per-table results."""
    databases = (
        JdbcDatabase.named(spark, name, connections) for name in (source, replica)
    )
    return reconcile(*databases, JobOutput(spark, out_dir))
