"""Recommended Spark configuration for the jobs and a SparkSession factory that applies it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that when parsing
# all features. With this limit Spark falls back to many small methods, which run about twice as fast.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# The streams join and count arbitrarily late rows, so their state is unbounded and
# must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing is far more expensive than reading, so use smaller input partitions than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.checkpoint.compress": "true",
    # Let Spark clean up checkpoints that no DataFrame references any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WIDE_ROW_SETTINGS,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; master, memory and shuffle partitions are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("propensa").config(map=settings).getOrCreate()
