"""Recommended Spark session configuration. The jobs also work with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs checkpoint a few DataFrames per micro-batch; clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Outputs have at most ten partitions, so tasks can write them concurrently and skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The filters of first-seen IDs are streaming state and may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterations (levels, waves, micro-batches) repeat the same plans; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "bitsieve") -> SparkSession.Builder:
    """A builder that leaves the master, memory and ``spark.checkpoint.dir`` to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)
