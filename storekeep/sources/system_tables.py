"""Read system tables from a live database, to be joined in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from storekeep.sources.jdbc import JdbcDatabase

# Queries for table and column metadata, by platform. The Hive warehouse's system tables are in the
# relational database backing its metastore.
SYSTEM_TABLE_QUERIES = {
    "mysql": {
        "tables": "SELECT table_schema, table_name, table_comment FROM information_schema.tables",
        "columns": """
            SELECT table_schema, table_name, ordinal_position, column_name, data_type, column_type, is_nullable,
                   column_default, column_comment
            FROM information_schema.columns""",
    },
    "hive": {
        "dbs": "SELECT DB_ID, NAME FROM DBS",
        "tbls": "SELECT TBL_ID, DB_ID, SD_ID, TBL_NAME FROM TBLS",
        "table_params": "SELECT TBL_ID, PARAM_KEY, PARAM_VALUE FROM TABLE_PARAMS",
        "sds": "SELECT SD_ID, CD_ID FROM SDS",
        "columns_v2": "SELECT CD_ID, INTEGER_IDX, COLUMN_NAME, TYPE_NAME, COMMENT FROM COLUMNS_V2",
    },
    "gp": {
        "pg_namespace": "SELECT CAST(oid AS bigint) AS oid, nspname FROM pg_namespace",
        "pg_class": """
            SELECT CAST(oid AS bigint) AS oid, CAST(relnamespace AS bigint) AS relnamespace, relname, relkind
            FROM pg_class""",
        "pg_attribute": """
            SELECT CAST(attrelid AS bigint) AS attrelid, attnum, attname, attnotnull, attisdropped,
                   format_type(atttypid, atttypmod) AS column_type, pg_get_expr(adbin, adrelid) AS column_default
            FROM pg_attribute LEFT JOIN pg_attrdef ON adrelid = attrelid AND adnum = attnum""",
        "pg_description": """
            SELECT CAST(objoid AS bigint) AS objoid, objsubid, description
            FROM pg_description WHERE classoid = CAST('pg_class' AS regclass)""",
    },
}


def read_system_tables(
    database: JdbcDatabase, platform: str, site_id: int
) -> dict[str, DataFrame]:
    """Read a platform's system tables for one site, lowercasing column names and adding a ``site_id`` column."""

    def read_query(sql: str) -> DataFrame:
        df = database.query(sql)
        return df.toDF(*map(str.lower, df.columns)).withColumn(
            "site_id", lit(site_id).cast("bigint")
        )

    return {
        name: read_query(sql) for name, sql in SYSTEM_TABLE_QUERIES[platform].items()
    }


def read_lock_views(database: JdbcDatabase) -> tuple[DataFrame, DataFrame]:
    """Read the serving database's current locks and sessions, with columns renamed to match the sample tables."""
    locks_df = database.ask(
        "SELECT pid, CAST(relation AS bigint) AS relation, mode AS lock_mode, granted FROM pg_locks"
    )
    # These columns are named procpid and current_query in older releases, and pid and query in newer ones.
    column_mapping = {"procpid": "pid", "query": "current_query"}
    return locks_df, database.ask("SELECT * FROM pg_stat_activity").withColumnsRenamed(
        column_mapping
    )
