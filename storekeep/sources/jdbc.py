"""Parallel JDBC reads, and writes that tolerate executor failures."""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from hashlib import sha256
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from storekeep.functions.quoting import column
from storekeep.operators.conversion import ErrorLimits, TypedLoad
from storekeep.sources.databases import TargetDatabase, declared_schema
from storekeep.sources.dialects import DIALECTS, dialect_of
from storekeep.sources.key_ranges import (
    SAMPLES_PER_RANGE,
    KeyColumn,
    choose_bounds,
    range_conditions,
    sample_sql,
)
from storekeep.workspace import materialize, create_small_df

SETTING_PREFIX = "spark.storekeep.jdbc"
CONNECTIONS = 8
BATCH_LOG_TABLE = "storekeep_batches"

_ROWS_PER_ROUND_TRIP = 10_000
_LOAD_ATTEMPTS = 3
_COUNTS_PER_STATEMENT = 50
_UNKEYED_SPLIT_COLUMNS = 3
_INTERNAL_TABLE_PATTERN = re.compile(rf"{BATCH_LOG_TABLE}|staging_[0-9a-f]{{16}}")

# java.sql.Types codes that every database can sort: integers and decimals, then dates, timestamps and non-LOB
# character and binary types. PostgreSQL UUIDs can only be identified by type name.
_EXACT_NUMERIC_TYPES = (-6, 5, 4, -5, 2, 3)
_OTHER_SORTABLE_TYPES = (91, 93, 1, 12, -15, -9, -2, -3)
_UUID_TYPE_NAME = "uuid"


class LoadError(RuntimeError):
    """Raised when rows fail validation against the target schema or are not loaded exactly once."""


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings. The repr shows only the user, since the URL and options may also contain secrets."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def to(
        cls,
        dialect: str,
        database: str,
        host: str = "localhost",
        port: int | None = None,
        user: str | None = None,
        password: str | None = None,
        **options: str,
    ) -> "Connection":
        """Build a connection to a 'mysql', 'greenplum', 'oracle', 'sqlserver' or embedded 'derby' database."""
        dialect_spec = DIALECTS[dialect]
        url = dialect_spec.url_template.format(
            host=host, port=port or dialect_spec.default_port, database=database
        )
        return cls(url, user, password, options)

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Connection":
        """Build a connection from the session settings ``spark.storekeep.jdbc.<name>.{url,user,password}``.

        Other settings under that prefix, such as ``.gssencmode``, are passed through as JDBC options.
        """
        prefix = f"{SETTING_PREFIX}.{name}."
        conf = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if not conf.get("url"):
            raise LookupError(f"{prefix}url is not set")
        return cls(
            conf.pop("url"), conf.pop("user", None), conf.pop("password", None), conf
        )

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties, including credentials."""
        credentials = {"user": self.user, "password": self.password}
        return {
            **self.options,
            **{name: value for name, value in credentials.items() if value is not None},
        }


class JdbcDatabase(TargetDatabase):
    """Reads and writes tables in a connection's default schema, using up to ``connections`` concurrent connections.

    Table names must match the database catalog exactly. ``split_columns`` optionally maps tables to the column used
    to partition their reads. All failures raise an exception.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection: Connection,
        connections: int = CONNECTIONS,
        split_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.connections = connections
        self.dialect = dialect_of(connection.url)
        self._connection = connection
        self._split_columns = split_columns or {}
        self._options = {
            "url": connection.url,
            "driver": self.dialect.class_name,
            **connection.properties(),
        }

    @classmethod
    def named(
        cls,
        spark: SparkSession,
        name: str,
        connections: int = CONNECTIONS,
        split_columns: Mapping[str, str] | None = None,
    ) -> "JdbcDatabase":
        """Create an instance from a named connection in the session settings."""
        return cls(
            spark, Connection.from_settings(spark, name), connections, split_columns
        )

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding the batch log and staging tables."""
        tables = self._catalog().select("table_name").distinct().collect()
        return sorted(
            name for (name,) in tables if not _INTERNAL_TABLE_PATTERN.fullmatch(name)
        )

    def table_comment(self, table: str) -> str | None:
        """Return the table comment, if any."""
        return next(
            (row.table_comment for row in self._described(table).values()), None
        )

    def table_schema(self, table: str) -> StructType:
        """Return the table schema, including declared lengths and nullability."""
        non_nullable = {
            name for name, row in self._described(table).items() if row.required
        }
        schema = declared_schema(self._reader(self.dialect.quote(table)).load().schema)
        return StructType(
            [
                StructField(f.name, f.dataType, f.name not in non_nullable)
                for f in schema
            ]
        )

    def row_counts(self, tables: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and the exact ``table_cnt`` for each table. Counts are pushed down to the database."""
        names = list(dict.fromkeys(tables))
        if not names:
            return create_small_df(
                self.spark, [], "table_name string, table_cnt bigint"
            )
        count_queries = [
            f"SELECT {index} AS table_no, {self.dialect.count_sql} AS n FROM {self.dialect.quote(name)}"
            for index, name in enumerate(names)
        ]
        num_statements = min(
            len(names), max(self.connections, -(-len(names) // _COUNTS_PER_STATEMENT))
        )
        results = (
            self.ask(" UNION ALL ".join(count_queries[i::num_statements]))
            for i in range(num_statements)
        )
        name_col = lit(names)[col("table_no").cast("int")]
        counts_df = reduce(DataFrame.union, results).coalesce(self.connections)
        return counts_df.select(
            name_col.alias("table_name"), col("n").cast("bigint").alias("table_cnt")
        )

    def read(
        self, table: str, split_by: str | None = None, where: str | None = None
    ) -> DataFrame:
        """Read a table with its column comments, optionally filtered by the SQL predicate ``where``.

        The read is partitioned as in :meth:`query`, using the primary key by default.
        """
        relation = self.dialect.quote(table)
        relation = (
            f"(SELECT * FROM {relation} WHERE {where}) chosen" if where else relation
        )
        df = self._split_read(
            relation,
            split_by or self._split_columns.get(table),
            self._primary_key(table),
        )
        comments = {
            name: row.column_comment for name, row in self._described(table).items()
        }
        return df.select(
            *(
                column(n).alias(
                    n, metadata={"comment": comments[n]} if comments.get(n) else {}
                )
                for n in df.columns
            )
        )

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database and read the result in parallel.

        The database sorts the keys to find range partitions with equal row counts. Ranges are based on ``split_by``
        (a numeric, temporal or string column), plus additional columns if its values are skewed. The choice only
        affects performance, and an indexed column is best. If no column is sortable, a single connection is used.
        Each partition runs a separate query, so the source data should not change during the read.
        """
        return self._split_read(_as_subquery(sql), split_by)

    def ask(self, sql: str) -> DataFrame:
        """Run a query over a single connection. Intended for small result sets."""
        return self._reader(_as_subquery(sql)).load()

    def create_table(
        self, table: str, schema: StructType, rows: DataFrame | None = None
    ) -> None:
        """Create a table using the database's default type mappings, and load ``rows`` if given."""
        empty_df = self.spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
        empty_df.write.format("jdbc").options(
            **self._options, dbtable=self.dialect.quote(table)
        ).save()
        if rows is not None:
            self._fill(self.dialect.quote(table), *self._checked(table, rows))

    def append(
        self, table: str, rows: DataFrame, batch_id: str | int | None = None
    ) -> int:
        """Atomically append a batch to a table and return the number of rows inserted.

        A ``batch_id`` makes the append idempotent: it is recorded in ``storekeep_batches`` in the same transaction as
        the rows, and recorded batches are skipped. If two runs append the same batch concurrently, one fails.
        """
        digest = (
            None
            if batch_id is None
            else sha256(f"{table}\0{batch_id}".encode()).hexdigest()
        )
        if digest and self._is_logged(digest):
            return 0
        valid_df, count = self._checked(table, rows)
        if count:
            log_sql = (
                [
                    f"INSERT INTO {self.dialect.quote(BATCH_LOG_TABLE)} VALUES ('{digest}', {count})"
                ]
                if digest
                else []
            )
            self._move_in(table, valid_df, count, *log_sql)
        return count

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table in one transaction, preserving its definition. ``rows`` may be read from the same table.

        Validation errors, key violations and interruptions all leave the existing rows intact. Uses ``DELETE``
        because ``TRUNCATE`` commits implicitly in some databases.
        """
        self._move_in(
            table,
            *self._checked(table, rows),
            f"DELETE FROM {self.dialect.quote(table)}",
        )

    def execute(self, *statements: str) -> None:
        """Execute non-query statements in one transaction, rolling back if any of them fails."""
        with self._session() as conn:
            try:
                conn.setAutoCommit(False)
                for statement in statements:
                    conn.createStatement().execute(statement)
                conn.commit()
            except Exception:
                conn.rollback()
                raise

    def _session(self) -> closing:
        jvm = self.spark.sparkContext._jvm
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
            self._options["driver"]
        )
        properties = jvm.java.util.Properties()
        for name, value in self._connection.properties().items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self._connection.url, properties)
        )

    def _primary_key(self, table: str) -> list[str]:
        with self._session() as conn:
            result = conn.getMetaData().getPrimaryKeys(
                conn.getCatalog(), conn.getSchema(), table
            )
            key_columns = [
                (result.getString("COLUMN_NAME"), result.getInt("KEY_SEQ"))
                for _ in iter(result.next, False)
            ]
        return [name for name, _ in sorted(key_columns, key=lambda item: item[1])]

    def _is_logged(self, digest: str) -> bool:
        """Return whether a batch is in the batch log. Digests keep distinct batch IDs distinct under any collation."""
        log = self.dialect.quote(BATCH_LOG_TABLE)
        if not self._described(BATCH_LOG_TABLE):
            self.execute(
                f"CREATE TABLE {log} (batch_digest CHAR(64) NOT NULL PRIMARY KEY, added_rows DECIMAL(19))"
            )
        return not self.ask(
            f"SELECT added_rows FROM {log} WHERE batch_digest = '{digest}'"
        ).isEmpty()

    def _move_in(
        self, table: str, rows: DataFrame, count: int, *pre_statements: str
    ) -> None:
        """Load a staging table, then copy it to the target in one transaction, since tasks commit independently."""
        target = self.dialect.quote(table)
        staging = self.dialect.quote(f"staging_{uuid.uuid4().hex[:16]}")
        self.execute(self.dialect.empty_copy_sql.format(copy=staging, table=target))
        try:
            self._fill(staging, rows, count)
            self.execute(
                *pre_statements, f"INSERT INTO {target} SELECT * FROM {staging}"
            )
        finally:
            self.execute(f"DROP TABLE {staging}")

    def _reader(self, relation: str) -> DataFrameReader:
        options = {
            "dbtable": relation,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            "preferTimestampNTZ": True,
        }
        return self.spark.read.format("jdbc").options(**{**options, **self._options})

    def _split_read(
        self, relation: str, split_by: str | None, primary_key: Sequence[str] = ()
    ) -> DataFrame:
        key = (
            self._split_key(relation, split_by, primary_key)
            if self.connections > 1
            else []
        )
        if bounds := key and choose_bounds(
            self._key_samples(relation, key), self.connections
        ):
            predicates = range_conditions(self.dialect, key, bounds)
            return self._reader(relation).jdbc(
                self._connection.url, relation, predicates=predicates
            )
        return self._reader(relation).load()

    def _key_samples(self, relation: str, key: Sequence[KeyColumn]) -> list[tuple]:
        """Sample evenly spaced keys, using only the first (possibly indexed) column unless it yields duplicates."""
        step = max(
            1, self._row_count(relation) // (self.connections * SAMPLES_PER_RANGE)
        )

        def sample_keys(columns: Sequence[KeyColumn]) -> list[tuple]:
            return [
                row[1:]
                for row in sorted(
                    self.ask(
                        sample_sql(self.dialect, relation, columns, step)
                    ).collect()
                )
            ]

        samples = sample_keys(key[:1])
        return (
            sample_keys(key)
            if len(key) > 1 and any(prev == curr for prev, curr in pairwise(samples))
            else samples
        )

    def _split_key(
        self, relation: str, split_by: str | None, primary_key: Sequence[str]
    ) -> list[KeyColumn]:
        """Choose sortable partition columns from ``split_by`` and the primary key.

        Without a primary key, a few other columns are used in its place, preferring numeric ones.
        """
        with self._session() as conn:
            metadata = (
                conn.createStatement()
                .executeQuery(f"SELECT * FROM {relation} WHERE 1 = 0")
                .getMetaData()
            )
            positions = {
                metadata.getColumnLabel(index): index
                for index in range(1, metadata.getColumnCount() + 1)
            }
            types = {
                name: metadata.getColumnType(index) for name, index in positions.items()
            }
            sortable = [
                name
                for name, jdbc_type in types.items()
                if jdbc_type in _EXACT_NUMERIC_TYPES + _OTHER_SORTABLE_TYPES
                or metadata.getColumnTypeName(positions[name]) == _UUID_TYPE_NAME
            ]
        requested = [
            name for name in positions if split_by and name.lower() == split_by.lower()
        ]
        if split_by and not requested:
            raise LookupError(f"there is no column {split_by} to divide the read by")
        fallback = sorted(
            sortable, key=lambda name: types[name] not in _EXACT_NUMERIC_TYPES
        )[:_UNKEYED_SPLIT_COLUMNS]
        key_names = (
            name
            for name in dict.fromkeys([*requested, *(primary_key or fallback)])
            if name in sortable
        )
        return [
            KeyColumn(
                name, name not in primary_key, types[name] in _EXACT_NUMERIC_TYPES
            )
            for name in key_names
        ]

    def _catalog(self) -> DataFrame:
        columns_df = self.ask(self.dialect.columns_sql)
        return columns_df.toDF(
            "table_name", "table_comment", "column_name", "column_comment", "required"
        )

    def _described(self, table: str) -> dict[str, Row]:
        return {
            row.column_name: row
            for row in self._catalog().filter(col("table_name") == table).collect()
        }

    def _checked(self, table: str, rows: DataFrame) -> tuple[DataFrame, int]:
        """Validate and cast rows to the table schema, and return them with their count.

        The input is materialized first so it cannot change after validation.
        """
        target_schema = self.table_schema(table)
        load = TypedLoad(materialize(rows), target_schema)
        result = load.verdicts(ErrorLimits(records=0)).first()
        if not result.passed:
            raise LoadError(
                f"{result.bad_rows} of {result.total_rows} rows do not fit {table}; nothing was written"
            )
        return load.good_rows(), result.total_rows

    def _fill(self, table: str, rows: DataFrame, count: int) -> None:
        """Truncate and load a table, retrying on a row count mismatch.

        A task lost after its commit is rerun and writes duplicates, which the count check detects.
        """
        options = {
            "dbtable": table,
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": self.connections,
            **self._options,
        }
        for _ in range(_LOAD_ATTEMPTS):
            self.execute(f"TRUNCATE TABLE {table}")
            rows.write.format("jdbc").options(**options).mode("append").save()
            if self._row_count(table) == count:
                return
        raise LoadError(
            f"{table} does not hold the {count} rows that were loaded; is another job writing to it?"
        )

    def _row_count(self, relation: str) -> int:
        return int(
            self.ask(f"SELECT {self.dialect.count_sql} AS n FROM {relation}").first()[0]
        )


def _as_subquery(sql: str) -> str:
    return f"({sql.strip().removesuffix(';')}\n) answer"
