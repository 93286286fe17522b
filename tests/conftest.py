"""Shared fixtures for the Spark session, test data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.catalog import JOBS
from tallyhouse.operators.joins import SMALL_TABLE_SETTING
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import JobResults, write_data_folder

# Tests run many plans over few rows, so the JVM's slower optimising JIT compiler never pays off.
# Hadoop spawns a process for each local file it writes; vfork reduces that overhead.
_QUICK_START_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks once, to mimic a cluster.

    The session time zone observes daylight saving time to expose time zone dependent results.
    """
    session = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _QUICK_START_OPTIONS)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", 3)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.codegen.useIdInClassName", False)
        .config("spark.sql.artifact.isolation.enabled", False)
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to force the large-table code paths."""
    overrides = {
        SMALL_TABLE_SETTING: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory):
    """Write two variants of the smallest dataset: one with edge-case rows added and one empty."""
    base_dir = data_root / "sf0.001"
    return {
        "odd": write_data_folder(
            tmp_path_factory.mktemp("odd"), base_dir, EDGE_CASE_ROWS
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), base_dir, None),
    }


@pytest.fixture(scope="session")
def results(spark, data_dirs, request):
    """Cache job results per dataset, precomputing those for the selected tests in parallel."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    required_runs = [
        (case["job"], case["folder"])
        for case in cases
        if {"job", "folder"} <= case.keys()
    ]
    job_results = JobResults(spark, JOBS, data_dirs)
    with ThreadPoolExecutor(4) as pool:
        for job, folder in dict.fromkeys(required_runs):
            pool.submit(job_results.rows, job, folder)
    return job_results
