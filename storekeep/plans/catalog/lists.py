"""Jobs that preview and audit the manually maintained table allow and deny lists."""

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import name_lists
from storekeep.operators.name_lists import TABLE_LISTS
from storekeep.sources.tables import read_tables


def denylist_filter(
    spark: SparkSession, data_dir: str, *, list_name: str = "ingest_deny"
) -> DataFrame:
    """Preview the tables not excluded by a deny list; by default, the source tables that will be ingested."""
    tables, list_entries = read_tables(spark, data_dir, "catalog_tables", "name_lists")
    return name_lists.apply_deny_list(
        TABLE_LISTS[list_name].tables(tables), list_entries, list_name
    )


def allowlist_filter(
    spark: SparkSession, data_dir: str, *, list_name: str = "gp_allow"
) -> DataFrame:
    """Preview the tables that an allow list selects; by default, the serving tables that may be documented."""
    tables, list_entries = read_tables(spark, data_dir, "catalog_tables", "name_lists")
    return name_lists.apply_allow_list(
        TABLE_LISTS[list_name].tables(tables), list_entries, list_name
    )


def name_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list entries that match no table, and suggest the intended table for whitespace or case mismatches.

    Lists use exact matching, so a mistyped deny list entry silently fails to exclude its table.
    """
    return name_lists.find_unmatched_entries(
        *read_tables(spark, data_dir, "name_lists", "catalog_tables")
    )
