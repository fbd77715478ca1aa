"""DDL and copy specifications generated from the source database catalog."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    min_by,
    size,
    struct,
    to_json,
    transform,
    when,
)

from storekeep.functions.layers import (
    AUDIT_COLUMNS,
    DEFAULT_RAW_TYPE,
    PARTITION_COLUMN,
    RAW_TABLE_NAME,
    raw_type,
)
from storekeep.functions.quoting import (
    backtick_quote,
    double_quoted,
    mysql_literal,
    warehouse_literal,
)
from storekeep.functions.text import empty_to_null, render_template
from storekeep.operators.catalog import (
    SOURCE,
    TABLE_KEY,
    WAREHOUSE,
    filter_tables_by_columns,
    with_column_list,
)
from storekeep.operators.conversion import ErrorLimits
from storekeep.operators.name_lists import apply_deny_list
from storekeep.operators.ordering import with_row_number
from storekeep.workspace import materialize

_RAW_TABLE_DDL = (
    "CREATE TABLE IF NOT EXISTS {table} (\n  {columns}\n){comment}\n"
    f"PARTITIONED BY (`{PARTITION_COLUMN}` string COMMENT 'Day of the snapshot')\n"
    "STORED AS ORC\n"
    "TBLPROPERTIES ('orc.compress'='NONE')"
)


def _format_and_join(
    items: Column | str, formatter: Callable[[Column], Column], separator: str = ","
) -> Column:
    return array_join(transform(items, formatter), separator)


def _optional_clause(keyword: str, value: Column) -> Column:
    """Prefix ``value`` with ``keyword``, or return null if ``value`` is null."""
    return concat(lit(keyword), value)


def ingested_tables(tables: DataFrame, name_lists: DataFrame) -> DataFrame:
    """Return the source tables that are ingested into the raw layer."""
    return apply_deny_list(SOURCE.tables(tables), name_lists, "ingest_deny")


def ingest_specs(
    tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Build the raw table name, DDL, and reader and writer column lists for each ingested table."""
    tables_with_columns = with_column_list(
        ingested_tables(tables, name_lists),
        columns,
        struct(
            lower("column_name").alias("name"),
            raw_type(F.col("data_type")).alias("type"),
            F.col("column_comment").alias("comment"),
        ).alias("landed"),
    )
    audit_columns = [
        struct(
            lit(name).alias("name"),
            lit(DEFAULT_RAW_TYPE).alias("type"),
            lit(comment).alias("comment"),
        )
        for name, comment in AUDIT_COLUMNS.items()
    ]
    reader_columns = F.col("column_list.landed")
    writer_columns = concat(reader_columns, array(*audit_columns))

    def format_column_ddl(column: Column) -> Column:
        comment = _optional_clause("COMMENT ", warehouse_literal(column["comment"]))
        return concat_ws(" ", backtick_quote(column["name"]), column["type"], comment)

    raw_table = render_template(RAW_TABLE_NAME, table="table_name")
    ddl = render_template(
        _RAW_TABLE_DDL,
        table=backtick_quote(raw_table),
        columns=_format_and_join(writer_columns, format_column_ddl, ",\n  "),
        comment=_optional_clause(" COMMENT ", warehouse_literal("table_comment")),
    )
    return tables_with_columns.select(
        *TABLE_KEY,
        raw_table.alias("ods_table"),
        array_join(reader_columns["name"], ",").alias("reader_columns"),
        _format_and_join(
            writer_columns, lambda col: concat_ws(" ", col["name"], col["type"])
        ).alias("writer_columns"),
        ddl.alias("ddl"),
    )


def replication_specs(
    tables: DataFrame, columns: DataFrame, limits: ErrorLimits
) -> DataFrame:
    """Build the column lists and JSON replication ``spec`` for each source table, keeping column names as stored."""
    column_names = F.col("column_list.column_name")
    spec = struct(
        F.col("table_name").alias("table"),
        column_names.alias("columns"),
        _optional_clause("TRUNCATE TABLE ", double_quoted("table_name")).alias(
            "before_load"
        ),
        lit("insert").alias("write_mode"),
        struct(
            lit(limits.records).alias("records"), lit(limits.share).alias("share")
        ).alias("error_limit"),
    )
    return with_column_list(SOURCE.tables(tables), columns, "column_name").select(
        *TABLE_KEY,
        size(column_names).cast("bigint").alias("column_count"),
        array_join(column_names, ",").alias("reader_columns"),
        _format_and_join(column_names, double_quoted).alias("writer_columns"),
        to_json(spec).alias("spec"),
    )


def source_ddl(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Generate a CREATE TABLE statement per source table, numbered by name within each site. Indexes are omitted."""
    column_ddl = concat_ws(
        " ",
        backtick_quote("column_name"),
        "column_type",
        when(F.col("not_null"), "NOT NULL"),
        _optional_clause("DEFAULT ", mysql_literal("column_default")),
        _optional_clause("COMMENT ", mysql_literal(empty_to_null("column_comment"))),
    )
    ddl = render_template(
        "CREATE TABLE {table} ({columns}){comment}",
        table=backtick_quote("table_name"),
        columns=array_join("column_list.definition", ", "),
        comment=_optional_clause(
            " COMMENT=", mysql_literal(empty_to_null("table_comment"))
        ),
    )
    statements = with_column_list(
        SOURCE.tables(tables), columns, column_ddl.alias("definition")
    ).select(*TABLE_KEY, ddl.alias("ddl"))
    return with_row_number(statements, ["site_id"], ["table_name"], "dump_no").select(
        *TABLE_KEY, "dump_no", "ddl"
    )


def detect_schema_drift(
    tables: DataFrame, columns: DataFrame, name_lists: DataFrame
) -> DataFrame:
    """Return the schema differences between each ingested table and its raw table.

    ``drift`` is 'table_missing', 'column_added', 'column_dropped' or 'type_changed'. Names are compared in
    lowercase, and the raw layer's audit columns are ignored.
    """
    targets = WAREHOUSE.tables(tables).select(
        "site_id",
        F.col("table_name").alias("raw_table"),
        F.col("table_id").alias("target_id"),
    )
    sources = materialize(
        filter_tables_by_columns(ingested_tables(tables, name_lists), columns)
        .withColumn(
            "raw_table", render_template(RAW_TABLE_NAME, table=lower("table_name"))
        )
        .join(targets, ["site_id", "raw_table"], "left")
        .select(*TABLE_KEY, F.col("table_id").alias("source_id"), "target_id")
    )
    has_target = F.col("target_id").isNotNull()
    in_source = F.col("table_id") == F.col("source_id")
    expected_type = min_by(
        raw_type(F.col("data_type")), when(in_source, F.col("ordinal"))
    )
    actual_type = min_by("column_type", when(~in_source, F.col("ordinal")))
    drift = (
        when(actual_type.isNull(), "column_added")
        .when(expected_type.isNull(), "column_dropped")
        .when(expected_type != actual_type, "type_changed")
    )
    column_diffs = (
        sources.filter(has_target)
        .withColumn("table_id", explode(array("source_id", "target_id")))
        .join(columns.withColumn("column_name", lower("column_name")), "table_id")
        .filter(~F.col("column_name").isin(*AUDIT_COLUMNS))
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            drift.alias("drift"),
            expected_type.alias("expected_type"),
            actual_type.alias("actual_type"),
        )
        .filter(F.col("drift").isNotNull())
    )
    missing_tables = sources.filter(~has_target).select(
        *TABLE_KEY, lit("").alias("column_name"), lit("table_missing").alias("drift")
    )
    return column_diffs.unionByName(missing_tables, allowMissingColumns=True)
