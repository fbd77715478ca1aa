"""Query pattern and table usage analysis of sampled serving database sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    desc,
    inline,
    lower,
    struct,
    when,
)

from storekeep.functions.statements import (
    ACCESS_TYPES,
    extract_table_references,
    normalize_statement,
    sanitize_statement,
)
from storekeep.operators.catalog import SERVING
from storekeep.operators.ordering import latest_by, top_n
from storekeep.operators.skew import balanced_join

_MENTION_KEY = ("site_id", "usename", "written_schema", "written_table")
_SAMPLE_COLUMNS = {
    f"{access_type}_samples": access_type for access_type in ACCESS_TYPES
}


def active_samples(sessions: DataFrame) -> DataFrame:
    """Return the samples that contain a statement, excluding idle sessions and hidden queries."""
    return sessions.filter(~col("current_query").startswith("<IDLE>"))


def frequent_query_patterns(sessions: DataFrame, max_patterns: int) -> DataFrame:
    """Return exact counts of the query patterns that make up at least ``1 / max_patterns`` of their site's samples.

    At most ``max_patterns`` patterns can reach that threshold, so only that many are joined to each site's total.
    """
    by_pattern = active_samples(sessions).groupBy(
        "site_id", normalize_statement(col("current_query")).alias("shape")
    )
    counts = by_pattern.agg(count("*").alias("samples_estimate"))
    return (
        top_n(
            counts,
            ["site_id"],
            [desc("samples_estimate"), asc("shape")],
            max_patterns,
            "rank",
        )
        .join(
            counts.groupBy("site_id").agg(
                F.sum("samples_estimate").alias("site_samples")
            ),
            "site_id",
        )
        .filter(col("samples_estimate") * max_patterns >= col("site_samples"))
        .select("site_id", "shape", "site_samples", "samples_estimate")
    )


def _extract_table_mentions(sessions: DataFrame) -> DataFrame:
    """Return sample counts by access type, and first and last seen times, per site, user and raw table name.

    Statements that differ only in their literals are grouped first, so they are parsed only once.
    """
    statements = (
        active_samples(sessions)
        .groupBy(
            "site_id",
            "usename",
            sanitize_statement(col("current_query")).alias("skeleton"),
        )
        .agg(
            count("*").alias("samples"),
            F.min("sampled_at").alias("first_seen"),
            F.max("sampled_at").alias("last_seen"),
        )
    )
    mentions = statements.select(
        "*", inline(extract_table_references(col("skeleton"), SERVING.schema))
    ).withColumns(
        {
            name: when(col("access") == access_type, col("samples"))
            for name, access_type in _SAMPLE_COLUMNS.items()
        }
    )
    return _aggregate_mentions(mentions, *_MENTION_KEY)


def _aggregate_mentions(mentions: DataFrame, *group_cols: str) -> DataFrame:
    sample_totals = (F.sum(name).alias(name) for name in _SAMPLE_COLUMNS)
    time_range = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return mentions.groupBy(*group_cols).agg(*sample_totals, *time_range)


def _resolve_table_names(mentions: DataFrame, tables: DataFrame) -> DataFrame:
    """Resolve names to catalog tables case-insensitively, preferring an exact-case match when several tables match."""
    keyed_mentions = mentions.withColumn(
        "name", lower(concat_ws(".", "written_schema", "written_table"))
    )
    keyed_tables = tables.withColumn(
        "name", lower(concat_ws(".", "schema_name", "table_name"))
    )
    match_score = struct(
        col("table_name") == col("written_table"),
        col("schema_name") == col("written_schema"),
    )
    matches = balanced_join(
        keyed_mentions, keyed_tables, ["site_id", "name"]
    ).withColumn("fit", match_score)
    return latest_by(matches, _MENTION_KEY, ["fit", "table_id"])


def table_usage(sessions: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the samples in which each user read, modified or maintained each serving table.

    An unreferenced table gets one row with ``usage`` 'unused'. Names that match no table are ignored.
    """
    table_cols = ["site_id", "table_id", "schema_name", "table_name"]
    serving_tables = tables.filter(col("platform") == SERVING.platform).select(
        *table_cols
    )
    usage_stats = _aggregate_mentions(
        _resolve_table_names(_extract_table_mentions(sessions), serving_tables),
        "table_id",
        "usename",
    )
    access_types = concat_ws(
        "+",
        *(
            when(col(name) > 0, access_type)
            for name, access_type in _SAMPLE_COLUMNS.items()
        ),
    )
    usage = when(col("last_seen").isNull(), "unused").otherwise(access_types)
    return (
        serving_tables.join(usage_stats, "table_id", "left")
        .fillna(0, list(_SAMPLE_COLUMNS))
        .select(
            *table_cols,
            "usename",
            usage.alias("usage"),
            *_SAMPLE_COLUMNS,
            "first_seen",
            "last_seen",
        )
    )
