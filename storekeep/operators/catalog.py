"""Table and column metadata from the catalogs of a site's three databases."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, try_element_at

from storekeep.functions.layers import dictionary_type_name, layer_rank, table_layer
from storekeep.functions.numbers import parse_unsigned_int
from storekeep.functions.text import null_to_empty
from storekeep.operators.ordering import with_row_number, collect_sorted

TABLE_KEY = ("site_id", "table_name")


@dataclass(frozen=True)
class MainSchema:
    """A database platform and the schema that the jobs document on it."""

    platform: str
    schema: str

    def matches(self) -> Column:
        """Return a predicate that matches catalog tables in this schema."""
        return (col("platform") == self.platform) & (col("schema_name") == self.schema)

    def tables(self, catalog_tables: DataFrame) -> DataFrame:
        """Return the ID, site, name and comment of each table in this schema."""
        return catalog_tables.filter(self.matches()).select(
            "table_id", *TABLE_KEY, "table_comment"
        )


SOURCE = MainSchema("mysql", "front")
WAREHOUSE = MainSchema("hive", "dw")
SERVING = MainSchema("gp", "public")


def user_columns(columns: DataFrame) -> DataFrame:
    """Filter out system columns."""
    return columns.filter(col("ordinal") >= 0)


def filter_tables_by_columns(
    tables: DataFrame, columns: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return tables with at least one row in ``columns``, or with none if ``how="left_anti"``."""
    return tables.join(columns.select("table_id").distinct(), "table_id", how)


def is_described_column() -> Column:
    """Match the columns documented for the serving database: user columns with a comment, even an empty one."""
    return (col("ordinal") > 0) & col("column_comment").isNotNull()


def described_tables(
    tables: DataFrame, columns: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return serving tables with at least one commented user column, or with none if ``how="left_anti"``."""
    return filter_tables_by_columns(
        SERVING.tables(tables), columns.filter(is_described_column()), how
    )


def _to_dictionary_columns(
    df: DataFrame, index: Column, name: Column, type_name: Column
) -> DataFrame:
    """Project column metadata from any catalog onto the data dictionary's common schema."""
    return df.select(
        *TABLE_KEY,
        index.alias("integer_idx"),
        null_to_empty("table_comment").alias("tbl_comment"),
        name.alias("column_name"),
        type_name.alias("column_type_name"),
        "column_comment",
    )


def source_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the source database's columns with lowercased names."""
    joined = SOURCE.tables(tables).join(columns, "table_id")
    return _to_dictionary_columns(
        joined, col("ordinal"), lower("column_name"), col("column_type")
    )


def warehouse_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the warehouse's columns. A table without columns yields one row with null column fields."""
    joined = WAREHOUSE.tables(tables).join(columns, "table_id", "left")
    return _to_dictionary_columns(
        joined, col("ordinal"), col("column_name"), col("column_type")
    )


def serving_columns(
    tables: DataFrame, columns: DataFrame, include_uncommented: bool = False
) -> DataFrame:
    """Return serving columns (by default only commented ones) with zero-based indexes and dictionary type names."""
    column_filter = col("ordinal") > 0 if include_uncommented else is_described_column()
    joined = SERVING.tables(tables).join(columns.filter(column_filter), "table_id")
    return _to_dictionary_columns(
        joined,
        col("ordinal") - 1,
        col("column_name"),
        dictionary_type_name(col("column_type")),
    )


def with_layer(df: DataFrame) -> DataFrame:
    """Add ``layer`` and ``layer_rank``, derived from the table name."""
    table_name = col("table_name")
    return df.withColumns(
        {"layer": table_layer(table_name), "layer_rank": layer_rank(table_name)}
    )


def with_layer_line_numbers(columns: DataFrame) -> DataFrame:
    """Add each row's layer and a per-site ``line_no``, ordered by layer, table and column position."""
    return with_row_number(
        with_layer(columns),
        ["site_id"],
        ["layer_rank", "table_name", "integer_idx"],
        "line_no",
    )


def join_columns(
    tables: DataFrame, columns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join tables to their columns, partitioned by table so that aggregating the columns needs no second shuffle.

    The merge hint also prevents Spark from broadcasting ``columns``, which is far smaller on disk than in memory.
    """
    return tables.join(columns.hint("merge"), "table_id", how)


def with_column_list(
    tables: DataFrame, columns: DataFrame, *fields: Column | str
) -> DataFrame:
    """Add ``column_list``, a sorted array of structs of the ordinal and ``fields``. Drop tables without columns."""
    column_structs = columns.select(
        "table_id", struct("ordinal", *fields).alias("entry")
    )
    column_list = collect_sorted("entry.*").alias("column_list")
    return (
        join_columns(tables, column_structs).groupBy(*tables.columns).agg(column_list)
    )


def stored_statistics(tables: DataFrame) -> DataFrame:
    """Read each warehouse table's row count and raw size from its properties, using 0 if missing or invalid."""

    def get_statistic(key: str) -> Column:
        last_param = try_element_at(
            F.filter("params", lambda param: param["param_key"] == key), lit(-1)
        )
        return coalesce(parse_unsigned_int(last_param["param_value"]), lit(0))

    return tables.filter(col("platform") == WAREHOUSE.platform).select(
        "table_id",
        "site_id",
        "schema_name",
        "table_name",
        get_statistic("numRows").alias("total_records"),
        get_statistic("rawDataSize").alias("total_size"),
    )


def table_descriptions(
    table_names: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Look up each site and table name in :func:`described_tables`, returning ``found`` and the comment or ''."""
    return table_names.join(
        described_tables(tables, columns), list(TABLE_KEY), "left"
    ).select(
        *TABLE_KEY,
        col("table_id").isNotNull().alias("found"),
        null_to_empty("table_comment").alias("table_desc"),
    )
