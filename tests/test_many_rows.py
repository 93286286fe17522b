"""Duplicate detection on millions of keys bounds task memory, even with minimal partition settings."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import dedup
from tallyhouse.sources.scratch import materialize
from tests.support import values

NUM_KEYS = 6_000_000

# Counting all keys in a single task uses over 500 MB.
TASK_MB = 300


@pytest.fixture
def rows(spark):
    """Return synthetic rows ending in three duplicate keys, in a session set to one task per stage."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session.range(0, NUM_KEYS + 3, numPartitions=4).selectExpr(
        "id", f"id % {NUM_KEYS} AS key"
    )


@contextmanager
def tasks_taking_at_most(spark, max_memory_mb):
    """Assert that the block's tasks stay within the memory limit and the session config is restored."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker, peak_memory_mb = sc.statusTracker(), []
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
            task_metrics = (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            )
            peak_memory_mb += [
                metrics.peakExecutionMemory() / 1e6 for metrics in task_metrics
            ]
    assert 0 < max(peak_memory_mb) <= max_memory_mb
    assert spark.conf.getAll == original_conf


def test_mark_first_per_key_bounds_task_memory(rows):
    with tasks_taking_at_most(rows.sparkSession, TASK_MB):
        marked_df = dedup.mark_first_per_key(rows, F.col("key"), [F.asc("id")])
    assert values(marked_df.filter(~F.col(dedup.IS_FIRST)), "id") == [
        NUM_KEYS,
        NUM_KEYS + 1,
        NUM_KEYS + 2,
    ]
    assert marked_df.filter(dedup.IS_FIRST).count() == NUM_KEYS


def test_find_candidate_duplicates_bounds_task_memory(rows):
    with tasks_taking_at_most(rows.sparkSession, TASK_MB):
        candidates_df = dedup.find_candidate_duplicates(rows, F.col("key"))
    assert values(dedup.find_duplicate_keys(candidates_df, "key"), "key", "count") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_count_duplicate_keys_bounds_task_memory(rows):
    with tasks_taking_at_most(rows.sparkSession, TASK_MB):
        assert dedup.count_duplicate_keys(materialize(rows), "key") == 3
