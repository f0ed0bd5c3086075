"""Helpers for creating a Spark session, logging pipeline steps and running jobs concurrently."""

import logging
import time
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A pipeline generates several hundred classes; the default of 100 causes repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, leaving the rest to ``spark-submit``."""
    builder = SparkSession.builder.appName("tracklake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def step(spark: SparkSession, name: str) -> Iterator[None]:
    """Log a pipeline step and its duration, and label its jobs with ``name`` in Spark's event log."""
    sc = spark.sparkContext
    start_time = time.monotonic()
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(name)
    log.info("%s: started", name)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
    log.info("%s: done in %.1f s", name, time.monotonic() - start_time)


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for a small number of items so their stages share the cluster.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
