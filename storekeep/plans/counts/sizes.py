"""Jobs that track and forecast warehouse table growth."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import sizes
from storekeep.plans.defaults import BUSINESS_DAY, HISTORY_START
from storekeep.sources.tables import read_table, read_tables


def growth_lookup(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY, days: int = 1
) -> DataFrame:
    """Return each warehouse table's row count and size at the start of ``day`` and ``days`` earlier, with the growth."""
    end_time = datetime.combine(day, time())
    tables, size_history = read_tables(
        spark, data_dir, "catalog_tables", "data_grow_info"
    )
    return sizes.growth_between(
        tables, size_history, end_time - timedelta(days), end_time
    )


def storage_growth_by_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    day: date = BUSINESS_DAY
) -> DataFrame:
    """Compute the daily storage size per site and layer from ``first_day`` through ``day``."""
    return sizes.layer_sizes(
        *read_tables(spark, data_dir, "data_grow_info", "catalog_tables"),
        first_day,
        day
    )


def table_growth_forecast(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY, days: int = 30
) -> DataFrame:
    """Fit a linear trend to each table's size history, and forecast its size ``days`` after ``day``."""
    return sizes.size_forecast(
        read_table(spark, data_dir, "data_grow_info"), day + timedelta(days)
    )
