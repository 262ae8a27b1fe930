"""Default Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The Spark UI is disabled, so avoid regenerating the formatted plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each job has a dedicated session, so per-session class loaders only slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs reuse expressions across many stages; at the default size, the codegen cache evicts them between uses.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are small but CPU-intensive, so even 1 MB benefits from multiple cores. Large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use hash aggregation for per-work-center sketches instead of falling back to sorting after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM does not JIT-compile larger methods, so code generated to clean a wide sheet would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Names are upper-cased to compare codes; loading ICU for that costs seconds in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streams never drop late data, so the state store must support state larger than the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_DEFAULTS` without overriding values set by the cluster or the caller."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "routeworks", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master, memory and `spark.checkpoint.dir` come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return apply_defaults(builder.getOrCreate())
