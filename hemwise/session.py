"""SparkSession setup and performance tuning. None of these settings affects results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only to keys that the cluster configuration does not set.
RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write the accepted and rejected partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streams accept arbitrarily late data, so state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default of 100, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    app_name: str = "hemwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RUNTIME_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings tuned for small tables."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
