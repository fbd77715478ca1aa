"""Daily row counts of monitored tables.

The history is first deduplicated to one row per table and day, so window partitions are bounded by the number of days.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    datediff,
    explode,
    get,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    unix_date,
    when,
)

from storekeep.functions.json_text import chat_payload
from storekeep.functions.numbers import ratio
from storekeep.functions.text import is_non_empty, render_template
from storekeep.operators.ordering import latest_by, collect_sorted
from storekeep.operators.runs import day_outcomes
from storekeep.operators.skew import balanced_join

TABLE_KEY = ("site_id", "table_name")
TABLE_DAY_KEY = (*TABLE_KEY, "statistics_date")
COUNT_ORDER = ("create_time", "table_cnt")

REPORT_HEADER = "Row counts {statistics_date}"
REPORT_LINE = "{table_desc}({table_name}) rows={table_cnt} ratio={ratio}"


def daily_counts(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest stored count for each table and day, keeping ``extra_cols``."""
    return latest_by(
        history.select(*TABLE_DAY_KEY, "table_cnt", "create_time", *extra_cols),
        TABLE_DAY_KEY,
        [*COUNT_ORDER, *extra_cols],
    )


def _previous_day_count() -> Column:
    """Return the previous calendar day's count, or null if it is missing. Never fall back to an earlier day."""
    window = Window.partitionBy(*TABLE_KEY).orderBy("statistics_date")
    is_consecutive = (
        datediff("statistics_date", lag("statistics_date").over(window)) == 1
    )
    return when(is_consecutive, lag("table_cnt").over(window))


def _with_ratio(counts: DataFrame, previous_count: Column) -> DataFrame:
    with_previous = counts.withColumn("previous_cnt", coalesce(previous_count, lit(0)))
    return with_previous.withColumn(
        "ratio", ratio(col("table_cnt"), col("previous_cnt"))
    )


def with_day_ratio(counts: DataFrame) -> DataFrame:
    """Add ``previous_cnt`` and the decimal ``ratio`` to :func:`daily_counts`. Both are 0 if the prior day is missing."""
    return _with_ratio(counts, _previous_day_count())


def site_row_counts(tables: Mapping[str, DataFrame], sites: DataFrame) -> DataFrame:
    """Compute each table's exact ``table_cnt`` for every ``site_id`` in ``sites``, using 0 if it has no rows."""
    tagged_dfs = (
        df.select("site_id", lit(name).alias("table_name"))
        for name, df in tables.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*TABLE_KEY)
        .agg(F.count("*").alias("table_cnt"))
    )
    expected_keys = (
        sites.select("site_id")
        .distinct()
        .withColumn("table_name", explode(lit(list(tables))))
    )
    return expected_keys.join(counts, list(TABLE_KEY), "left").fillna(0, ["table_cnt"])


def compare_with_history(counts: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """Tag new counts with ``day`` and add the previous day's count and description, plus the day-over-day ratio."""
    previous_day = history.filter(col("statistics_date") == lit(day - timedelta(1)))
    previous_counts = daily_counts(previous_day, "table_desc").select(
        *TABLE_KEY, "table_desc", col("table_cnt").alias("stored_cnt")
    )
    joined = counts.join(previous_counts, list(TABLE_KEY), "left").withColumn(
        "statistics_date", lit(day)
    )
    return _with_ratio(joined, col("stored_cnt")).drop("stored_cnt")


def format_count_reports(
    counts: DataFrame,
    header_template: str = REPORT_HEADER,
    line_template: str = REPORT_LINE,
) -> DataFrame:
    """Build one chat message per site and day: a header followed by one line per table, sorted by name.

    ``header_template`` may reference ``site_id``, ``statistics_date`` and ``table_count``.
    ``line_template`` may reference any input column.
    """
    lines = collect_sorted(
        "table_name",
        render_template(line_template, **{name: name for name in counts.columns}).alias(
            "line"
        ),
    )
    daily_reports = counts.groupBy("site_id", "statistics_date").agg(
        F.count("*").alias("table_count"), lines["line"].alias("lines")
    )
    fields = ["site_id", "statistics_date", "table_count"]
    message = concat_ws(
        "\n",
        render_template(header_template, **{name: name for name in fields}),
        "lines",
    )
    return daily_reports.select(*fields, message.alias("message")).withColumn(
        "payload", chat_payload("message")
    )


def detect_count_anomalies(
    history: DataFrame, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Return anomalous counts: 'emptied' (fell to 0), 'drop' (below 0.5x baseline) or 'spike' (above 1.5x baseline).

    The baseline is the lower median over the previous ``lookback_days``, of which at least ``min_days`` must have a count.
    """
    lookback_window = (
        Window.partitionBy(*TABLE_KEY)
        .orderBy(unix_date("statistics_date"))
        .rangeBetween(-lookback_days, -1)
    )
    count = col("table_cnt").cast("decimal(19,0)")
    baseline = col("baseline").cast("decimal(19,0)")
    anomaly = (
        when((count == 0) & (baseline > 0), "emptied")
        .when(count * 2 < baseline, "drop")
        .when(count * 2 > baseline * 3, "spike")
    )
    return (
        daily_counts(history.filter(col("table_cnt") >= 0))
        .withColumn("past", sort_array(collect_list("table_cnt").over(lookback_window)))
        .select(
            *TABLE_DAY_KEY,
            "table_cnt",
            get("past", shiftright(size("past") - 1, 1)).alias("baseline"),
            size("past").alias("baseline_days"),
        )
        .withColumn("anomaly", anomaly)
        .filter((col("baseline_days") >= min_days) & col("anomaly").isNotNull())
    )


def stalled_tables(
    history: DataFrame, loaders: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return counts unchanged from the previous day, with that day's outcome for the project that loads the table.

    ``loaders`` maps each table to its ``project_name``. ``load_state`` is 'no_project', 'not_run', 'succeeded'
    or 'not_succeeded'.
    """
    stalled_tables = (
        daily_counts(history)
        .withColumn("unchanged", col("table_cnt") == _previous_day_count())
        .filter("unchanged")
        .select(*TABLE_DAY_KEY, "table_cnt")
        .join(loaders.filter(is_non_empty("project_name")), list(TABLE_KEY), "left")
    )
    load_outcomes = day_outcomes(runs, "project_name").withColumnRenamed(
        "run_day", "statistics_date"
    )
    load_state = when(col("project_name").isNull(), "no_project").otherwise(
        coalesce("outcome", lit("not_run"))
    )
    return balanced_join(
        stalled_tables,
        load_outcomes,
        ["site_id", "statistics_date", "project_name"],
        "left",
    ).select(
        *TABLE_DAY_KEY, "table_cnt", "project_name", load_state.alias("load_state")
    )
