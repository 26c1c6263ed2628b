"""Build a Spark session tuned for the library's jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that only take effect at Spark startup.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh generates several hundred classes, which streams and reports reuse heavily.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily readings compress to about four bytes each in Parquet, so even small files are worth splitting,
    # and file size greatly underestimates in-memory size when Spark decides whether to broadcast a table.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.fileCompressionFactor": "10",
    # Each feed response is about 50 KB, and a task holds a whole batch of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # JSON may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Reporting tools use ANSI double-quoted identifiers for display names.
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when using spark-submit.

    `DEFAULT_SETTINGS` apply only to keys not set in `settings` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
