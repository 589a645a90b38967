"""SparkSession factory with defaults tuned for this library. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joining the profiles runs dozens of sorts per task, and each allocates a memory page of up to 64 MB up front.
    "spark.buffer.pageSize": "4m",
    # The JVM does not JIT-compile methods above this size, which scans of the wide feature table would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A feature build compiles more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Enable Parquet page skipping for snapshot lookups of up to 20,000 keys instead of 2,000.
    "spark.sql.parquet.pushdown.inFilterThreshold": "100",
    # Capturing a Python call site for every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "earlywarn",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` and resource sizing are normally left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
