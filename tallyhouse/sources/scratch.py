"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss. Unlike a cached DataFrame, it also supports column
pruning and gives the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import files

# Stored as a Spark local property, so a load's threads inherit it and other loads are isolated.
_SCOPE_PROPERTY = "tallyhouse.scratch.scope"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not (sc.master == "local" or sc.master.startswith("local[")):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.make_temporary_folder(spark, tempfile.gettempdir(), "scratch")
    )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder shared by all executors and deleted when the application exits."""
    return files.make_temporary_folder(spark, _get_shared_folder(spark), purpose)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so they don't accumulate across loads.

    DataFrames backed by those tables must not be used afterwards.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.temporary_folder(spark, _get_shared_folder(spark), "steps") as folder:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def _new_table_folder(spark: SparkSession) -> str:
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or new_folder(
        spark, "step"
    )
    return f"{parent_dir}/{uuid.uuid4().hex}"


def _write_and_read_back(
    rows: DataFrame, folder: str, compact: bool = False
) -> DataFrame:
    files.write_parquet(rows, folder, compact=compact)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_and_read_back(rows, _new_table_folder(rows.sparkSession), compact)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result`` and delete its intermediate tables."""
    folder = _new_table_folder(spark)
    with scope(spark):
        return _write_and_read_back(build_result(), folder)


def materialize_with_metrics(
    rows: DataFrame, /, compact: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_cols), compact),
        observation.get,
    )
