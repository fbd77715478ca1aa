"""Metadata extracts from the source, warehouse and serving catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from storekeep.functions.text import null_to_empty
from storekeep.operators import catalog
from storekeep.operators.name_lists import listed_tables, apply_allow_list
from storekeep.operators.system_catalogs import from_dumps
from storekeep.sources.bucketed import publish_bucketed
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import read_catalog, read_table, read_tables

COLUMNS_PER_BUCKET = 2_000_000


def system_catalog_extract(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build a unified catalog from the system table dumps of all sites and platforms, and list each table's columns.

    The result is written to ``catalog_tables`` and ``catalog_columns``, so ``out_dir`` can be used as a data directory.
    """
    catalog_dfs = from_dumps(
        *read_tables(
            spark, data_dir, "mysql_system_rows", "hive_system_rows", "gp_system_rows"
        )
    )
    output = JobOutput(spark, out_dir)
    tables, columns = map(
        output.publish, ("catalog_tables", "catalog_columns"), catalog_dfs
    )
    return catalog.join_columns(tables, columns, "left").drop("table_id", "params")


def bucket_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the catalog's tables and columns bucketed and sorted by ``table_id``, and count each table's columns.

    Jobs that use ``out_dir`` as their data directory can then join the two and group columns by table without a shuffle.
    ``out_dir`` may be the same as ``data_dir``. By default, the number of buckets scales with the column count.
    """
    tables, columns = read_catalog(spark, data_dir)
    buckets = buckets or max(
        spark.sparkContext.defaultParallelism, -(-columns.count() // COLUMNS_PER_BUCKET)
    )
    output = JobOutput(spark, out_dir)
    tables = publish_bucketed(
        tables, output.path("catalog_tables"), "table_id", buckets
    )
    columns = publish_bucketed(
        columns, output.path("catalog_columns"), "table_id", buckets
    )
    table_metadata = tables.drop("table_comment", "params")
    return (
        catalog.join_columns(table_metadata, columns, "left")
        .groupBy(*table_metadata.columns)
        .agg(count("ordinal").alias("columns"))
    )


def tables_with_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables that have at least one column and can therefore be copied."""
    tables, columns = read_catalog(spark, data_dir)
    return catalog.filter_tables_by_columns(catalog.SOURCE.tables(tables), columns)


def table_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's layer from its name. Names that match no layer default to ``tmp`` with rank 8."""
    return catalog.with_layer(
        read_table(spark, data_dir, "catalog_tables").drop("table_comment", "params")
    )


def mysql_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the columns of each site's allow-listed source tables in the data dictionary's format."""
    tables, columns = read_catalog(spark, data_dir)
    return catalog.source_columns(
        apply_allow_list(
            tables, read_table(spark, data_dir, "name_lists"), "mysql_allow"
        ),
        columns,
    )


def hive_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the warehouse's columns, numbering the rows of each site in layer, table and column order."""
    numbered_columns = catalog.with_layer_line_numbers(
        catalog.warehouse_columns(*read_catalog(spark, data_dir))
    )
    position_cols = ["site_id", "line_no", "layer", "layer_rank", "table_name"]
    return numbered_columns.select(
        *position_cols,
        "tbl_comment",
        "column_name",
        "column_type_name",
        "column_comment",
        "integer_idx",
    )


def gp_column_catalog(
    spark: SparkSession, data_dir: str, *, include_uncommented: bool = False
) -> DataFrame:
    """Extract the serving database's commented columns, with type names normalized for the data dictionary."""
    return catalog.serving_columns(*read_catalog(spark, data_dir), include_uncommented)


def nest_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table across all catalogs, with its columns nested in an ordered array."""
    tables, columns = read_catalog(spark, data_dir)
    table_metadata = tables.select(
        "table_id",
        "site_id",
        "platform",
        "schema_name",
        "table_name",
        null_to_empty("table_comment").alias("tbl_comment"),
    )
    return catalog.with_column_list(
        table_metadata,
        catalog.user_columns(columns),
        "column_name",
        "column_type",
        "column_comment",
    )


def metastore_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each warehouse table's row count and raw size from its table properties, without scanning it."""
    return catalog.stored_statistics(read_table(spark, data_dir, "catalog_tables"))


def table_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each monitored table's description for the row count report."""
    monitored_tables = listed_tables(
        read_table(spark, data_dir, "name_lists"), "count_watch"
    )
    return catalog.table_descriptions(monitored_tables, *read_catalog(spark, data_dir))
