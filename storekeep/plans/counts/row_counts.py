"""Jobs that collect row counts for monitored tables and analyze the count history."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from storekeep.functions.times import timestamp_ntz_literal
from storekeep.operators import counts
from storekeep.operators.catalog import table_descriptions
from storekeep.operators.counts import TABLE_DAY_KEY
from storekeep.operators.dictionary import table_loaders
from storekeep.operators.name_lists import listed_tables
from storekeep.plans.defaults import RUN_DAY, WATCHED_TABLES
from storekeep.sources.databases import FolderDatabase, SourceDatabase
from storekeep.sources.jdbc import CONNECTIONS, JdbcDatabase
from storekeep.sources.outbox import alert_id
from storekeep.sources.outputs import JobOutput
from storekeep.sources.tables import SCHEMAS, read_catalog, read_table, read_tables
from storekeep.sources.versioned import VersionedTable
from storekeep.workspace import materialize

_WATCHED_COUNTS_SCHEMA = f"run_no int, {SCHEMAS['count_history']}, ratio double"


def _add_create_time(comparison: DataFrame) -> DataFrame:
    return comparison.withColumns(
        {
            "create_time": timestamp_ntz_literal(datetime.now(UTC)),
            "ratio": col("ratio").cast("double"),
        }
    )


def _select_ratio_columns(comparison: DataFrame) -> DataFrame:
    return comparison.select(
        *TABLE_DAY_KEY, "table_cnt", "previous_cnt", col("ratio").cast("double")
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    if not names:
        raise ValueError("name at least one table to count")
    return {name: read_table(spark, data_dir, name) for name in names}


def table_row_counts(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """Count the rows of each given table across all sites. Duplicate table names are counted once."""
    if not tables:
        raise ValueError("name at least one table to count")
    return FolderDatabase(spark, data_dir).row_counts(tables)


def count_database(
    spark: SparkSession,
    *,
    source: str,
    tables: Sequence[str] = (),
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Push row counts down to the database for the given tables (default: all), fetching only one row per table."""
    database = JdbcDatabase.named(spark, source, connections)
    return database.row_counts(tables or database.table_names())


def row_count_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = RUN_DAY,
    tables: Sequence[str] = WATCHED_TABLES,
    out_dir: str | None = None,
) -> DataFrame:
    """Count each site's rows in the monitored tables, and compare them with the previous day's stored counts.

    The counts are appended to the output's ``count_history``, which is seeded from the data directory, and
    one report per site is queued in the outbox. A rerun appends new counts that supersede the earlier ones.
    """
    monitored_tables = _read_tables_by_name(spark, data_dir, tables)
    output = JobOutput(spark, out_dir)
    history_table = output.table("count_history")
    input_history = read_table(spark, data_dir, "count_history").withColumn(
        "ratio", lit(None).cast("double")
    )
    if not history_table.version().number:
        history_table.append(input_history)
    # The input history may have new counts since the table was seeded. Duplicates in the union are harmless.
    history = history_table.read().unionByName(input_history)
    comparison = materialize(
        counts.compare_with_history(
            counts.site_row_counts(monitored_tables, history), history, day
        )
    )
    history_table.append(_add_create_time(comparison).select(*history.columns))
    output.outbox.queue("row_counts", counts.format_count_reports(comparison))
    return _select_ratio_columns(comparison)


def count_watch_list(
    database: SourceDatabase,
    catalog: DataFrame,
    day: date,
    watch_list: Sequence[str],
    site_id: int,
    output: JobOutput,
) -> DataFrame:
    """Count the rows of a site's listed database tables, regardless of their columns, and return the updated history.

    ``catalog`` maps ``table_name`` to ``table_desc`` and is read on every run. The counts are appended to
    ``watched_counts`` with the next ``run_no``, and the report is queued in the outbox. An empty list or an
    unknown table name fails the run before anything is written.
    """
    if not watch_list:
        raise ValueError("name at least one table to count")
    if unknown_tables := sorted(set(watch_list).difference(database.table_names())):
        raise LookupError(f"the database has no tables {unknown_tables}")
    history_table = VersionedTable(
        database.spark,
        output.path("watched_counts"),
        _WATCHED_COUNTS_SCHEMA,
        col("statistics_date"),
    )
    row_counts = database.row_counts(watch_list)
    run_cols = {
        "site_id": lit(site_id).cast("bigint"),
        "run_no": lit(history_table.version().number + 1),
    }
    comparison = materialize(
        counts.compare_with_history(
            row_counts.withColumns(run_cols),
            history_table.read([str(day - timedelta(1))]),
            day,
        )
        .drop("table_desc")
        .join(
            catalog.groupBy("table_name").agg(F.max("table_desc").alias("table_desc")),
            "table_name",
            "left",
        )
        .fillna("", ["table_desc"])
    )
    history_table.append(
        _add_create_time(comparison).select(
            *StructType.fromDDL(_WATCHED_COUNTS_SCHEMA).names
        )
    )
    report = counts.format_count_reports(comparison).withColumn(
        "alert_id", alert_id("row_counts", "site_id", run_cols["run_no"])
    )
    output.outbox.queue("row_counts", report, known_new=True)
    return history_table.read()


def monitor_watched_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str,
    site_id: int,
    day: date,
    out_dir: str | None = None,
) -> DataFrame:
    """Query, store and report the database row counts of the serving tables on a site's 'count_watch' list."""
    monitored_tables = listed_tables(
        read_table(spark, data_dir, "name_lists").filter(col("site_id") == site_id),
        "count_watch",
    )
    descriptions = table_descriptions(monitored_tables, *read_catalog(spark, data_dir))
    table_names = [row.table_name for row in monitored_tables.collect()]
    output = JobOutput(spark, out_dir)
    return count_watch_list(
        JdbcDatabase.named(spark, source),
        descriptions,
        day,
        table_names,
        site_id,
        output,
    )


def latest_count_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reruns in the count history, keeping the latest count for each table and day."""
    return counts.daily_counts(read_table(spark, data_dir, "count_history"))


def day_over_day_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each table's daily count, and its ratio to the previous calendar day's, for the whole history."""
    return _select_ratio_columns(
        counts.with_day_ratio(
            counts.daily_counts(read_table(spark, data_dir, "count_history"))
        )
    )


def row_count_report(
    spark: SparkSession,
    data_dir: str,
    *,
    header: str = counts.REPORT_HEADER,
    line: str = counts.REPORT_LINE,
    out_dir: str | None = None,
) -> DataFrame:
    """Render each site's daily row count report from the header and line templates, and queue it in the outbox."""
    history = read_table(spark, data_dir, "count_history").dropna(subset=["table_cnt"])
    comparison = counts.with_day_ratio(counts.daily_counts(history, "table_desc"))
    reports = materialize(counts.format_count_reports(comparison, header, line))
    JobOutput(spark, out_dir).outbox.queue("row_counts", reports)
    return reports


def row_count_anomalies(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Flag daily row counts that are outliers relative to the table's median over the preceding ``days`` days."""
    return counts.detect_count_anomalies(
        read_table(spark, data_dir, "count_history"), days
    )


def stalled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a table's row count was unchanged, and report whether the project that loads it ran."""
    history, dictionary_rows, runs = read_tables(
        spark, data_dir, "count_history", "dictionary_rows", "execution_flows"
    )
    return counts.stalled_tables(history, table_loaders(dictionary_rows), runs)
