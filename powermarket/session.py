"""Spark session settings."""

import math
import sys
import threading

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings for sessions created by this library.
_START_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One refresh or micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These settings affect only performance and memory usage, never results.
PREFERRED_SETTINGS = {
    # The default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep all cores busy on small incremental loads, where file writes dominate the cost.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Time series compress to a few bytes per row, so even a megabyte justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Each task aggregates its input in memory, and the default of 128 MB would hold over 30 million points.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Shuffled points also expand to several times their compressed size when aggregated or sorted.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # The default batch of 4,096 rows would use gigabytes of memory when each row is a whole document.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Archives expand about 20x when decompressed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}

# This many distinct points use about 170 MB in a task's aggregation hash table.
ROWS_PER_SHUFFLE_PARTITION = 1_000_000

_SHUFFLE_WIDTH = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_WIDTH_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the UTC time zone. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("powermarket").config(
        map=_START_SETTINGS | (settings or {})
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings without overriding values already set on the session."""
    # By default, partition discovery runs one task per directory, regardless of the available cores.
    listing = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    for key, value in (PREFERRED_SETTINGS | listing).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_shuffle_partitions(spark: SparkSession, n_rows: int) -> None:
    """Raise the initial shuffle partition count to fit ``n_rows``, so the task count scales with the data.

    Adaptive execution coalesces small partitions but never splits those of an aggregation. The count is
    read only when a DataFrame is evaluated, so it stays set and is never lowered.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_SHUFFLE_PARTITION)
    with _SHUFFLE_WIDTH_LOCK:
        if n_partitions > int(
            spark.conf.get(_SHUFFLE_WIDTH, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_SHUFFLE_WIDTH, str(n_partitions))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so they ship with the tasks that call them.

    Executors then do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
