"""Warehouse tables stored under one location and registered in the Spark or Hive catalog on first use."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storekeep.functions.layers import PARTITION_COLUMN
from storekeep.functions.quoting import column, quote_identifier, quote_literal
from storekeep.sources.databases import TargetDatabase
from storekeep.sources.definitions import (
    NUMBER_PROPERTY,
    DefinitionLog,
    TableDefinition,
    column_sql,
)
from storekeep.sources.files import SharedPath

OVERWRITE_MODE = "partitionOverwriteMode"
DAY_TABLE_OPTIONS = {"compression": "none", OVERWRITE_MODE: "dynamic"}


def list_tables_at(spark: SparkSession, location: str) -> list[str]:
    """List the tables at a location: those with a stored definition, plus any other date-partitioned folder."""
    partitioned_tables = SharedPath(spark, location).folders_with(
        f"{PARTITION_COLUMN}=*"
    )
    return sorted({*DefinitionLog(spark, location).table_names(), *partitioned_tables})


class Warehouse(TargetDatabase):
    """A catalog database whose tables are stored in folders under ``location``.

    The tables are external and their definitions are stored with them, so no metastore is needed. On first use, a
    table's catalog entry is synced with its definition and partition folders. Create a new instance to see later
    changes made by other sessions. Concurrent writers to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._files = SharedPath(spark, location)
        self.location = self._files.absolute()
        self.database = (
            database
            or f"storekeep_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self._log = DefinitionLog(spark, self.location)
        self._attached = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION {quote_literal(self.location)}"
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quote_identifier(self.database)}.{quote_identifier(table)}"

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        catalog_rows = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect()
        registered_tables = {
            row.tableName for row in catalog_rows if not row.isTemporary
        }
        return sorted(
            registered_tables.union(list_tables_at(self.spark, self.location))
        )

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        self.attach(table)
        return self.spark.table(self.qualified(table))

    def table_comment(self, table: str) -> str | None:
        """Return a table's comment, or None if it has none."""
        self.attach(table)
        return self.spark.catalog.getTable(self.qualified(table)).description

    def path(self, folder: str) -> str:
        """Resolve a table definition's folder to a fully qualified path."""
        return self._files.resolve(folder)

    def create_table(
        self,
        table: str,
        schema: StructType,
        file_format: str = "parquet",
        comment: str | None = None,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> TableDefinition:
        """Create a table if missing and return its definition. Column comments come from the schema metadata."""
        if not self.attach(table):
            data_schema = StructType(
                [field for field in schema if field.name != partition_by]
            )
            definition = TableDefinition(
                data_schema,
                table,
                file_format,
                comment,
                partition_by,
                dict(options or {}),
                1,
            )
            self._create(table, definition)
            self._log.record(table, definition)
            self._attached[table] = definition
        return self._attached[table]

    def redefine(self, table: str, **changes) -> TableDefinition:
        """Store a definition with updated ``columns``, ``comment`` or ``folder``, and sync the catalog to it."""
        current = self.attach(table)
        if changes.get("folder", current.folder) != current.folder:
            self.require_external(table)
        self._log.record(table, replace(current, **changes, number=current.number + 1))
        del self._attached[table]
        return self.attach(table)

    def require_external(self, table: str) -> None:
        """Raise ValueError unless the table is external, since dropping a managed table deletes its files."""
        if self.describe(table)["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} is a managed table, so its files cannot move; make it external first"
            )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table's rows, preserving its definition."""
        rows.select(*map(column, self.read(table).columns)).write.insertInto(
            self.qualified(table), overwrite=True
        )

    def describe(self, table: str, partition_sql: str = "") -> dict:
        """Return the catalog metadata for a table or one of its partitions."""
        (result_row,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} {partition_sql} AS JSON"
        ).collect()
        return json.loads(result_row[0])

    def attach(self, table: str) -> TableDefinition | None:
        """Register or sync a table in the catalog and return its definition, or None if it does not exist."""
        if table not in self._attached:
            definition = self._log.current(table)
            if self.spark.catalog.tableExists(self.qualified(table)):
                metadata = self.describe(table)
                definition = definition or self._as_catalogued(table, metadata)
                if (
                    int(metadata.get("table_properties", {}).get(NUMBER_PROPERTY, 0))
                    < definition.number
                ):
                    self._alter(table, metadata, definition)
                self._find_partitions(table, definition)
            elif definition := definition or self._as_written(table):
                self._create(table, definition)
            else:
                return None
            self._attached[table] = definition
        return self._attached[table]

    def _as_catalogued(self, table: str, metadata: dict) -> TableDefinition:
        """Build a definition from catalog metadata for a table that has no stored definition."""
        partition_cols = metadata.get("partition_columns", [])
        return TableDefinition(
            self.spark.table(self.qualified(table)).drop(*partition_cols).schema,
            metadata.get("location", table).removeprefix(f"{self.location}/"),
            metadata.get("provider", ""),
            metadata.get("comment"),
            partition_cols[0] if len(partition_cols) == 1 else None,
            metadata.get("storage_properties", {}),
        )

    def _as_written(self, table: str) -> TableDefinition | None:
        """Infer a definition for externally written, date-partitioned ORC data by merging all partition schemas."""
        if not self._files.exists(table) or table not in list_tables_at(
            self.spark, self.location
        ):
            return None
        data_schema = (
            self.spark.read.orc(self.path(table), mergeSchema=True)
            .drop(PARTITION_COLUMN)
            .schema
        )
        return TableDefinition(
            data_schema, table, "orc", None, PARTITION_COLUMN, DAY_TABLE_OPTIONS
        )

    def _create(self, table: str, definition: TableDefinition) -> None:
        self.spark.sql(
            definition.create_sql(self.qualified(table), self.path(definition.folder))
        )
        self._find_partitions(table, definition)

    def _alter(self, table: str, metadata: dict, definition: TableDefinition) -> None:
        """Sync the catalog entry. Recreate it if files were rewritten, as the catalog cannot change column types."""
        name = self.qualified(table)
        if self.path(metadata["location"]) != self.path(definition.folder):
            self.require_external(table)
            self.spark.sql(f"DROP TABLE {name}")
            self._create(table, definition)
            return
        comments = {
            field.name.lower(): field.metadata.get("comment")
            for field in self.spark.table(name).schema
        }
        if new_fields := [
            field for field in definition.columns if field.name.lower() not in comments
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({', '.join(map(column_sql, new_fields))})"
            )
        for field in definition.columns:
            if (comment := field.metadata.get("comment")) and not comments.get(
                field.name.lower(), comment
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN {quote_identifier(field.name)} COMMENT {quote_literal(comment)}"
                )
        if definition.comment and not metadata.get("comment"):
            self.spark.sql(
                f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = {quote_literal(definition.comment)})"
            )
        self.spark.sql(f"ALTER TABLE {name} SET {definition.properties_sql()}")

    def _find_partitions(self, table: str, definition: TableDefinition) -> None:
        name = self.qualified(table)
        table_dir = SharedPath(self.spark, self.path(definition.folder))
        if definition.partition_by and table_dir.exists():
            folders = {
                folder
                for folder in table_dir.names()
                if folder.startswith(f"{definition.partition_by}=")
            }
            if folders and not folders <= {
                row[0] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            }:
                self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)
