"""SparkSession configuration for this package's jobs.

These settings only tune performance. The jobs produce the same results on any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One site can account for a third of a table, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streams that run for months.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "storekeep",
    master: str | None = None,
    metastore_uris: str | None = None,
    warehouse_dir: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, connected to a Hive metastore if ``metastore_uris`` is set."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if metastore_uris:
        builder = builder.config(
            "spark.hadoop.hive.metastore.uris", metastore_uris
        ).enableHiveSupport()
    return builder.getOrCreate()
