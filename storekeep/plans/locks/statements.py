"""Jobs that analyze the SQL statements captured in session samples."""

from pyspark.sql import DataFrame, SparkSession

from storekeep.operators import statements
from storekeep.sources.tables import read_table, read_tables


def frequent_statements(
    spark: SparkSession, data_dir: str, *, one_in: int = 100
) -> DataFrame:
    """Find the query patterns that account for at least ``1 / one_in`` of a site's session samples."""
    return statements.frequent_query_patterns(
        read_table(spark, data_dir, "session_samples"), one_in
    )


def statement_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who reads, modifies or maintains each serving table, and which tables are unused.

    Polling captures only a sample of statements, so 'unused' means that no usage was observed.
    """
    sessions_df, tables_df = read_tables(
        spark, data_dir, "session_samples", "catalog_tables"
    )
    return statements.table_usage(sessions_df, tables_df)
