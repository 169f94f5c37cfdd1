"""Spark session setup and tuning. Job results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unlike the default INT96, these timestamps are compact and have statistics that let readers skip row groups.
MICROS_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# To find the latest versions, each task sorts its entire feed split, which takes 10x the split size in memory.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

# A row with several decimal sums is about 30x larger in the aggregation hash table than in the shuffle.
SMALL_TASK_CONF = {
    **SMALL_SPLIT_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) handles skewed join keys; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Contracts are exploded into many monthly rows, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **MICROS_TIMESTAMP_CONF,
    **SMALL_SPLIT_CONF,
    # A warehouse build compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the plan description after every stage, by default in its most verbose format.
    "spark.sql.ui.explainMode": "simple",
}

# Only for local mode, where this library launches the JVM. Cluster JVM tuning is left to the cluster's operators.
LOCAL_MODE_CONF = {
    # Batch jobs need throughput rather than short GC pauses, and a large code cache for generated code.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

# Without concurrent writers, Spark sorts all rows by partition before writing, even if they are already sorted.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    local_conf = LOCAL_MODE_CONF if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("coverbook").config(
        map={**DEFAULT_CONF, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size: the configured value, or one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Settings that already have the requested value are neither set nor restored, as another thread may own them.
    """
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
