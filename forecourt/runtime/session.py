"""SparkSession setup for the CLI. The library itself works with any session and does not change its config."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A model build compiles several hundred stages, and the default cache of 100 would keep evicting them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "forecourt") -> SparkSession.Builder:
    """Return a builder with ``RECOMMENDED_SETTINGS``. Master, memory and partitions are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
