"""Spark session settings and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides hot keys from
    # skew join detection unless skewed block sizes are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Rows are hashed after the shuffle, so even small partitions benefit from their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A yearly run uses about 400 generated classes, as does each subsequent year.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The library ships no JVM code to executors, so per-session class loaders are unnecessary,
    # and each one would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column doubles the planning time of a report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ringvault") -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs with independent outputs concurrently, so small jobs can use idle executors.

    Waits for all jobs before returning or raising, so a failure leaves no writes in flight.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
