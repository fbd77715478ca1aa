"""Comment coverage for tables and columns, and suggestions for missing column comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lower,
    min_by,
    struct,
    try_divide,
)

from storekeep.functions.layers import table_layer
from storekeep.functions.text import is_non_empty
from storekeep.operators.catalog import user_columns
from storekeep.operators.skew import balanced_join


def comment_coverage(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Count commented tables and columns per site, platform and layer, with subtotals under 'ALL'."""
    column_counts = (
        user_columns(columns)
        .groupBy("table_id")
        .agg(
            count("*").alias("columns"),
            count_if(is_non_empty("column_comment")).alias("commented"),
        )
    )
    group_keys = ["site_id", "platform", "layer"]
    return (
        tables.select(
            "table_id",
            "site_id",
            "platform",
            "table_name",
            is_non_empty("table_comment").alias("has_comment"),
        )
        .join(column_counts, "table_id", "left")
        .withColumn("layer", table_layer(col("table_name")))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            count("*").alias("table_count"),
            count_if("has_comment").alias("commented_tables"),
            F.sum("columns").alias("column_count"),
            F.sum("commented").alias("commented_columns"),
        )
        .fillna(
            {
                "platform": "ALL",
                "layer": "ALL",
                "column_count": 0,
                "commented_columns": 0,
            }
        )
        .withColumn("coverage", try_divide("commented_columns", "column_count"))
    )


def suggest_comments(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """For each uncommented column, suggest its site's most frequent comment for that name (case-insensitive)."""
    join_keys = ["site_id", "name_key"]
    site_columns = (
        user_columns(columns)
        .join(tables.select("table_id", "site_id"), "table_id")
        .select(
            "table_id",
            "ordinal",
            "column_name",
            "column_comment",
            "site_id",
            lower("column_name").alias("name_key"),
        )
    )
    suggestions = (
        site_columns.filter(is_non_empty("column_comment"))
        .groupBy(*join_keys, "column_comment")
        .count()
        .groupBy(*join_keys)
        .agg(
            min_by("column_comment", struct(-col("count"), "column_comment")).alias(
                "suggestion"
            ),
            F.max("count").alias("votes"),
            F.sum("count").alias("peers"),
        )
    )
    return balanced_join(
        site_columns.filter(~is_non_empty("column_comment")), suggestions, join_keys
    ).select("table_id", "ordinal", "column_name", "suggestion", "votes", "peers")
