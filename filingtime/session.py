"""Spark session configuration and job submission helpers."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Set on every session that reads or writes a table through this package.
REQUIRED_SETTINGS = {
    # Other Parquet readers treat Spark's default, INT96, as a naive timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if a downstream aggregation on the join key needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for sessions created by this package. Settings passed to spark-submit take precedence.
TUNING_SETTINGS = {
    # Streaming queries keep one state row per filing indefinitely, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Reports keep one sketch per label and year; beyond this many groups Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Use a shuffled hash join when every build-side partition is small at runtime, to avoid sorting the wide side.
    _HASH_JOIN_LIMIT: "64m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to a session, including one created externally."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "filingtime", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this package's defaults, overridden by ``settings``."""
    startup_settings = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of each column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Chained jobs repeat their plans and generate more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings | (settings or {}))
        .getOrCreate()
    )
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure_session(spark)


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the hash join threshold from ``TUNING_SETTINGS``, even to an external session.

    Accessions and URLs have common prefixes, which makes them slow sort keys. Spark still uses a
    sort-merge join if a partition is too large to hash. An existing threshold is left unchanged.
    """
    if spark.conf.get(_HASH_JOIN_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_HASH_JOIN_LIMIT, TUNING_SETTINGS[_HASH_JOIN_LIMIT])
    try:
        yield
    finally:
        spark.conf.unset(_HASH_JOIN_LIMIT)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. All actions finish before
    the first failure is raised, so the caller can clean up safely.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
