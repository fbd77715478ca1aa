"""Manually maintained name lists. Each belongs to one site and grows with it, so none is assumed to be small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when

from storekeep.functions.text import strip
from storekeep.operators.catalog import SERVING, SOURCE, WAREHOUSE

# Maps each list of table names to the schema that contains those tables.
TABLE_LISTS = {
    "ingest_deny": SOURCE,
    "mysql_allow": SOURCE,
    "hive_deny": WAREHOUSE,
    "gp_allow": SERVING,
    "manual_deny": SERVING,
    "count_watch": SERVING,
}


def listed_tables(name_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct ``site_id`` and ``table_name`` pairs in a list, without normalizing the names."""
    entries = name_lists.filter(
        (col("list_name") == list_name) & col("entry").isNotNull()
    )
    return entries.select("site_id", col("entry").alias("table_name")).distinct()


def apply_allow_list(
    tables: DataFrame, name_lists: DataFrame, list_name: str
) -> DataFrame:
    """Keep only the tables on their site's allow list. If a site has no such list, all its tables are dropped."""
    return tables.join(
        listed_tables(name_lists, list_name), ["site_id", "table_name"], "left_semi"
    )


def apply_deny_list(
    tables: DataFrame, name_lists: DataFrame, list_name: str
) -> DataFrame:
    """Filter out the tables on their site's deny list."""
    return tables.join(
        listed_tables(name_lists, list_name), ["site_id", "table_name"], "left_anti"
    )


def listed_requests(name_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the ``site_id`` and the trimmed ``project_name`` and ``job_id`` of each entry in a request list."""
    entries = name_lists.filter(
        (col("list_name") == list_name) & col("entry").isNotNull()
    )
    return entries.select(
        "site_id", strip("entry").alias("project_name"), strip("job_id").alias("job_id")
    )


def find_unmatched_entries(name_lists: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the distinct entries of :data:`TABLE_LISTS` that do not exactly match a table name.

    ``meant_table`` is the first table that matches when case and surrounding whitespace are ignored. ``problem`` is
    'padding' if trimming alone gives that name, 'case' if the case differs, and 'unknown' if no table matches.
    """
    scope_key = ["site_id", "platform"]
    entry = col("entry")
    suggestion = col("meant_table")
    platform = coalesce(
        *(
            when(col("list_name") == name, schema.platform)
            for name, schema in TABLE_LISTS.items()
        )
    )
    known_tables = tables.filter(
        SOURCE.matches() | WAREHOUSE.matches() | SERVING.matches()
    )
    normalized_names = known_tables.groupBy(
        *scope_key, lower(strip("table_name")).alias("loose")
    ).agg(F.min("table_name").alias("meant_table"))
    mismatch_type = (
        when(suggestion.isNull(), "unknown")
        .when(strip(entry) == suggestion, "padding")
        .otherwise("case")
    )
    return (
        name_lists.select("site_id", "list_name", "entry", platform.alias("platform"))
        .dropna()
        .distinct()
        .join(
            known_tables.select(*scope_key, col("table_name").alias("entry")),
            [*scope_key, "entry"],
            "left_anti",
        )
        .withColumn("loose", lower(strip(entry)))
        .join(normalized_names, [*scope_key, "loose"], "left")
        .select(
            "site_id",
            "list_name",
            "entry",
            mismatch_type.alias("problem"),
            "meant_table",
        )
    )
