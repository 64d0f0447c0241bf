"""Recommended SparkSession configuration. The jobs also work with any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Let AQE replace a sort-merge join with a shuffled hash join when one side's partitions are
    # small. Skipping the sort helps most with long string join keys such as session ids.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Capturing the Python call site of every column expression takes as long as a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs consist of many short queries, and each stream runs them in its own session. These two
    # settings let the queries share cached generated code instead of recompiling it.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
