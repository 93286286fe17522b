"""SparkSession creation, temporary config overrides and concurrent job execution."""

import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Maps (session, config key) to (original value, original value or Spark default, active bounds).
# All active bounds are tracked because threads can exit their contexts in any order.
_bounds: dict[tuple[SparkSession, str], tuple[str | None, str | None, list[str]]] = {}
_bounds_lock = Lock()

# Hadoop spawns a process for each local file it writes; vfork reduces that overhead.
_THROUGHPUT_OPTIONS = (
    "-XX:+UseParallelGC -XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a session tuned for local mode. On a cluster, pass your own session to the jobs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tallyhouse")
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", _THROUGHPUT_OPTIONS)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "UTC")
        .config(_SHUFFLE_PARTITIONS, cores)
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        # The next three settings allow codegen cache reuse across queries and stream restarts.
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.codegen.useIdInClassName", False)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def fewer_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Temporarily cap shuffle partitions. Streams started in this context keep the capped count."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set(_SHUFFLE_PARTITIONS, min(original_partitions, most))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def _parse_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def _bounded_setting(
    spark: SparkSession, conf_key: str, min_or_max: Callable, bound: int
) -> Iterator[None]:
    """Temporarily set a config to the ``min`` or ``max`` of its value and all active bounds."""
    with _bounds_lock:
        initial_state = spark.conf.get(conf_key, None), spark.conf.get(conf_key), []
        original_value, base_value, active_bounds = _bounds.setdefault(
            (spark, conf_key), initial_state
        )
        effective_bound = min_or_max(
            filter(None, (base_value, str(bound))), key=_parse_size
        )
        active_bounds.append(effective_bound)
        spark.conf.set(conf_key, min_or_max(active_bounds, key=_parse_size))
    try:
        yield
    finally:
        with _bounds_lock:
            active_bounds.remove(effective_bound)
            if not active_bounds:
                del _bounds[spark, conf_key]
            if (
                value := min_or_max(
                    active_bounds, key=_parse_size, default=original_value
                )
            ) is None:
                spark.conf.unset(conf_key)
            else:
                spark.conf.set(conf_key, value)


@contextmanager
def smaller_splits(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort in memory."""
    with _bounded_setting(spark, _SPLIT_BYTES, min, max_bytes):
        yield


@contextmanager
def more_tasks(
    spark: SparkSession, min_partitions: int, advisory_bytes: int
) -> Iterator[None]:
    """Temporarily use at least ``min_partitions`` partitions for scans and shuffles.

    Adaptive query execution coalesces shuffle partitions only up to ``advisory_bytes``. If
    coalescing is disabled, the session's shuffle partition count is unchanged.
    """
    if min_partitions <= 1:
        yield
        return
    with (
        _bounded_setting(
            spark,
            _MIN_SPLITS,
            max,
            max(min_partitions, spark.sparkContext.defaultParallelism),
        ),
        _bounded_setting(
            spark,
            _INITIAL_PARTITIONS,
            max,
            max(min_partitions, get_shuffle_partitions(spark)),
        ),
        _bounded_setting(spark, _ADVISORY_PARTITION_BYTES, min, advisory_bytes),
    ):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in input order. Any failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def run_for_each(
    spark: SparkSession, job: Callable[[Any], Any], items: Iterable
) -> list:
    """Run ``job`` on each item concurrently and return the results in input order."""
    return run_concurrently(spark, *[partial(job, item) for item in items])
