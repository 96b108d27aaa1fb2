"""Helpers for creating a Spark session and running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

# These settings do not affect results. The last four reduce the fixed overhead of small jobs.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(app_name: str = "chartlake") -> SparkSession:
    """Get or create the CLI's Spark session. Master, sizing and catalog come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def add_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode, so it need not be installed."""
    sc = spark.sparkContext
    package_root = str(Path(__file__).resolve().parents[1])
    python_path = sc.environment.get("PYTHONPATH", "")
    if sc.master.partition("[")[0] == "local" and package_root not in python_path.split(
        os.pathsep
    ):
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, (python_path, package_root))
        )


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[K], T], items: Iterable[K]
) -> dict[K, T]:
    """Run one job per item concurrently and return the results keyed by item, in input order."""
    items = list(items)
    results = run_concurrently(spark, *(partial(job, item) for item in items))
    return dict(zip(items, results, strict=True))
