"""Test that shards are contiguous, balanced and free of gaps."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    with_clashing_columns,
)
from tests.support import get_physical_plan, values


def collect_in_shard_order(df) -> list[dict]:
    return sorted(dicts(df), key=lambda row: (row["shard"], row["slot"]))


@pytest.mark.parametrize("shards", [1, 7, 1000])
def test_shards_are_contiguous_and_balanced_with_edge_case_rows(
    spark, as_if_large, shards
):
    rng = random.Random(4)
    texts = [*EDGE_CASE_TEXTS, *("é" * rng.randrange(300) for _ in range(400))]
    rows = [(rng.choice([None, 5, rng.getrandbits(62)]), text) for text in texts]
    rows += rows[:20]
    clashing_cols = ("_part", "_base", "_row", "bytes", "rows")
    docs = with_clashing_columns(
        make_documents(spark, rows), *clashing_cols, "shard", "slot", "size"
    )
    actual = collect_in_shard_order(assign_shards(docs, shards))

    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in actual]
    assert ids == sorted(ids)
    sizes = [len((row["text"] or "").encode()) + 1 for row in actual]
    assert [row["size"] for row in actual] == sizes
    assert [row["byte_offset"] for row in actual] == list(
        accumulate(sizes[:-1], initial=0)
    )
    assert {row["shard"] for row in actual} <= set(range(shards))
    for shard in range(shards):
        shard_rows = [row for row in actual if row["shard"] == shard]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / shards) < max(
            sizes
        )
    assert_passed_through(actual, *clashing_cols)


def test_hot_keys_and_long_texts_do_not_skew_partitions(spark, as_if_large):
    rows = [(n, "same", "en", "hot") for n in range(900)]
    rows += [(n, "long" * 500, "en", "rare") for n in range(900, 990)]
    sharded_df = assign_shards(make_documents(spark, rows), 4, order_by="source")
    partition_counts = (
        sharded_df.groupBy(F.spark_partition_id(), "source").count().groupBy("source")
    )
    (_, max_hot_rows), (_, max_rare_rows) = values(partition_counts.max("count"))
    assert max_hot_rows < 750 and max_rare_rows < 75


@pytest.mark.parametrize("repeated", [(50, "one and the same row"), (None, None)])
def test_duplicate_rows_span_partitions_and_get_unique_slots(
    spark, as_if_large, repeated
):
    rows = [
        *[(n, "other") for n in range(100)],
        *[(*repeated, str(n)) for n in range(900)],
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "_copy", "_tie")
    actual = collect_in_shard_order(
        assign_shards(docs, 4).withColumn("task", F.spark_partition_id())
    )

    duplicates = [row for row in actual if row["lang"] is not None]
    assert sorted(int(row["lang"]) for row in duplicates) == list(range(900))
    assert max(Counter(row["task"] for row in duplicates).values()) < 600
    sizes = [row["size"] for row in actual]
    assert [row["byte_offset"] for row in actual] == list(
        accumulate(sizes[:-1], initial=0)
    )
    shard_row_counts = Counter(row["shard"] for row in actual).values()
    assert [row["slot"] for row in actual] == [
        slot for count in shard_row_counts for slot in range(count)
    ]
    assert_passed_through(actual, "_copy", "_tie")


def test_documents_can_be_ordered_by_size(spark):
    sharded_df = assign_shards(
        make_documents(spark, ["ccc", None, "a"]), 1, order_by="size"
    )
    assert [row["doc_id"] for row in collect_in_shard_order(sharded_df)] == [1, 2, 0]


def test_oversized_document_gets_own_shard_without_python_udfs(spark):
    sharded_df = assign_shards(
        make_documents(spark, ["a", "b" * 5_000_000, "c"]), 5, order_by="text"
    )
    assert [(row["shard"], row["slot"]) for row in dicts(sharded_df)] == [
        (0, 0),
        (2, 0),
        (4, 0),
    ]
    plan = get_physical_plan(sharded_df)
    assert not [
        node for node in ("Python", "InArrow", "SinglePartition") if node in plan
    ]


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(make_documents(spark, ["some text"] * 90), str(tmp_path / "shards"), 2)
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row
            for file in files
            for row in pyarrow.parquet.read_table(file).to_pylist()
        ]
        expected = [(45 * shard + slot, slot) for slot in range(45)]
        assert [(row["doc_id"], row["slot"]) for row in rows] == expected
