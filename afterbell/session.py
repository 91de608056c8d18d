"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Indicators and per-day files are expensive relative to data size, so keep partitions small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # A lookback scans about 300 date partitions; avoid launching a listing task for each one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A single job overflows the default codegen cache. With artifact isolation, each restarted
    # stream would also get its own class loader and recompile every generated class.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. The tuning is optional and does not affect results."""
    builder = SparkSession.builder.appName("afterbell").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently, so that a small write does not leave the cluster idle.

    All actions finish before the first failure is raised. Results are returned in input order.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse in a block, unpersisting on exit unless it was already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
