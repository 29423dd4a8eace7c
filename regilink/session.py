"""SparkSession factory with default configuration tuned for these jobs."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "regilink",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or a batch compiles more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so it must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session() -> SparkSession:
    """Return the active session, or create one using ``DEFAULTS`` for any unset config keys."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # Configuration passed to spark-submit is only visible once the JVM has started.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
