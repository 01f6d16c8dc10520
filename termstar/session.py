"""Spark session configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site costs milliseconds for every column expression built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles a few hundred generated classes, and a stream compiles the same ones for every
    # micro-batch. These settings let later steps and restarted streams reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session for the warehouse jobs. Master and sizes come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("termstar")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def enable_skew_join_optimisation(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even if that introduces an extra shuffle.

    By default it keeps a hot key in one task when an aggregate on the same key follows the join.
    """
    set_defaults(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on the items concurrently, so that straggler tasks don't leave cores idle.

    Waits for all jobs to finish, then returns each item's result or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
