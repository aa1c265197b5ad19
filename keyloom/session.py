"""Spark session builders with the configuration that the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs run the same plans repeatedly, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Streaming jobs retain state for every key indefinitely, which is too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Size the code cache and metaspace up front so that generated code from many short jobs does not cause resize pauses.
LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
)


def cluster_session(name: str = "keyloom") -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SPARK_CONFIG).getOrCreate()


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Return a local-mode session for tests and small graphs."""
    local_config = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(LOCAL_JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": "8",
        # Small tasks would otherwise spend much of their time zeroing 64 MB memory pages.
        "spark.buffer.pageSize": "2m",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("keyloom").master(f"local[{cores}]")
    return builder.config(map=SPARK_CONFIG | local_config).getOrCreate()
