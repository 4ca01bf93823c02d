"""Spark settings tuned for these jobs. They affect performance but not results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Joins can be skewed by league, team or bookmaker. Split skewed partitions even if that
    # requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Names compress so well that even a small file holds enough rows for several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # For the same reason, a larger split holds more rows than a task can sort without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Unlike the INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets identical stages reuse compiled code across plans, e.g. in loops and streams.
    "spark.sql.codegen.useIdInClassName": "false",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Use the JVM's Unicode case mapping; loading ICU tables takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # A build has far more distinct stages than the default codegen cache holds, and an
    # isolated class loader would force every restarted stream to recompile its stages.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A table's version file marks a write as complete, so _SUCCESS files are unnecessary.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def build_session(
    app_name: str = "kickcast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the tuned defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_runtime_settings(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Apply the default runtime settings without overriding values already set on the session."""
    sc = spark.sparkContext
    settings = dict(RUNTIME_SETTINGS)
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(2 * sc.defaultParallelism)
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
