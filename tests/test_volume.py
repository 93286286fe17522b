"""Tests that loads stay within their shuffle and storage budgets, in bytes per transaction."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeysError
from tallyhouse.operators import dedup
from tallyhouse.operators.joins import SMALL_TABLE_SETTING, split_by_membership
from tallyhouse.plans import incremental, withdrawal
from tallyhouse.plans.bronze import read_landing_as_bronze
from tallyhouse.plans.conform import (
    KEY_COLUMN,
    MONTH_COLUMN,
    conform,
    read_bronze,
    build_silver_rows,
)
from tallyhouse.plans.silver import COPIES, SILVER, load_silver
from tallyhouse.plans.star import FACT, load_star, create_warehouse_for_star
from tallyhouse.session import smaller_splits
from tallyhouse.settings import DEFAULTS, TRX_10K
from tallyhouse.sources.scratch import materialize, scope
from tallyhouse.streaming.replay import Replay
from tests.support import make_bronze_tables, make_transaction, values, write_csv

NUM_ROWS = 20_000


def generate_transactions(spark, start_id=0):
    """Return bronze tables of distinct synthetic rows, skewed so 99.9% fall in one month."""
    bronze_tables = make_bronze_tables(spark, make_transaction())
    generated_df = spark.range(
        start_id, start_id + NUM_ROWS, numPartitions=2
    ).selectExpr(
        "string(id) AS id",
        "string(id * 7919 % 100003) AS amount",
        "if(id % 1000 = 0, '1970-01-01 00:00:00', '2024-03-09 05:04:00') AS time",
    )
    transactions_df = generated_df.crossJoin(
        F.broadcast(bronze_tables["trx_extra_10k"].drop(*generated_df.columns))
    )
    return bronze_tables | {"trx_extra_10k": materialize(transactions_df)}


@pytest.fixture
def little_memory(spark, as_if_large):
    """Set the broadcast threshold to fit a few thousand keys, but not the full key set."""
    spark.conf.set(SMALL_TABLE_SETTING, 64_000)


@contextmanager
def shuffling_at_most(spark, max_bytes_per_row):
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        spark_context.listenerBus().waitUntilEmpty(30_000)
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert (get_shuffle_write_bytes() - bytes_before) / NUM_ROWS <= max_bytes_per_row


def stored_bytes_per_row(folder):
    files = list(Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert files
    return sum(file.stat().st_size for file in files) / NUM_ROWS


def test_star_load_stays_within_shuffle_and_storage_budgets(
    spark, little_memory, tmp_path
):
    for name, df in generate_transactions(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with shuffling_at_most(spark, 25):
        warehouse = create_warehouse_for_star(spark, str(tmp_path))
        load_star(warehouse)
    expected_df = build_silver_rows(conform(read_bronze(spark, str(tmp_path)))).drop(
        "ingested_at"
    )
    assert values(warehouse.read(SILVER).drop("ingested_at")) == values(expected_df)
    for table in (SILVER, FACT):
        assert stored_bytes_per_row(f"{warehouse.root}/{table}") < 50


def test_membership_split_above_broadcast_threshold_avoids_full_shuffle(
    spark, little_memory
):
    df = spark.range(NUM_ROWS).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("key")
    )
    df = df.withColumn("key", F.when(F.col("id") > 0, F.col("key")))
    lookup_df = materialize(df.filter("id % 20 = 0"))
    with shuffling_at_most(spark, 25):
        unmatched_ids, matched_ids = (
            values(split_df, "id")
            for split_df in split_by_membership(df, lookup_df, "key")
        )
    assert matched_ids == list(range(20, NUM_ROWS, 20))
    assert sorted(unmatched_ids + matched_ids) == list(range(NUM_ROWS))


def test_dedup_with_many_duplicates_avoids_shuffling_unique_rows(spark, as_if_large):
    spark.conf.set(SMALL_TABLE_SETTING, 12_000)
    df = spark.range(NUM_ROWS).selectExpr(
        "id", f"sha2(string(id % {NUM_ROWS - 3000}), 512) AS key"
    )
    marked_df = dedup.mark_first_per_key(df, F.col("key"), [F.asc("id")])
    with shuffling_at_most(spark, 40):
        actual = values(marked_df, "id", "key", dedup.IS_FIRST)
    assert [is_first for *_, is_first in actual] == [True] * (NUM_ROWS - 3000) + [
        False
    ] * 3000


def test_hash_collisions_are_not_counted_as_duplicate_keys(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(dedup, "_HASH_BITS", 3)
    df = spark.range(103).selectExpr("id", "nullif(id % 100, 0) AS key")
    assert [dedup.count_duplicate_keys(df, key) for key in ("id", "key")] == [0, 3]


def test_split_size_overrides_exit_in_any_order_and_never_exceed_original(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, "2k")
    overrides = [smaller_splits(session, max_bytes) for max_bytes in (100, 500, 9000)]
    observed_sizes = []
    for override in overrides:
        override.__enter__()
    for override in overrides:
        observed_sizes.append(session.conf.get(config_key))
        override.__exit__(None, None, None)
    assert [*observed_sizes, session.conf.get(config_key)] == ["100", "500", "2k", "2k"]


def test_large_batch_merges_into_silver_without_shuffling_keys(
    spark, warehouse, little_memory
):
    load_silver(warehouse, generate_transactions(spark))
    with shuffling_at_most(spark, 40):
        incremental.merge_batch(
            warehouse, conform(generate_transactions(spark, NUM_ROWS - 2)), "second"
        )
    assert values(warehouse.read(SILVER), "id") == list(range(2 * NUM_ROWS - 2))
    assert values(warehouse.read(COPIES), "id") == [NUM_ROWS - 2, NUM_ROWS - 1]


def test_merge_inserts_new_key_despite_hash_collision(spark, warehouse, monkeypatch):
    monkeypatch.setattr(dedup, "_HASH_BITS", 1)
    rows = [make_transaction(id=str(row_id)) for row_id in range(9)]
    load_silver(warehouse, make_bronze_tables(spark, *rows[:5]))
    incremental.merge_batch(
        warehouse, conform(make_bronze_tables(spark, *rows[4:])), "second"
    )
    assert values(warehouse.read(SILVER, only="second"), "id") == [5, 6, 7, 8]
    assert values(warehouse.read(COPIES), "id") == [4]


def test_large_batch_appends_to_fact_table_without_shuffling_keys(
    spark, warehouse, little_memory
):
    load_silver(warehouse, generate_transactions(spark))
    load_star(warehouse)
    incremental.merge_batch(
        warehouse, conform(generate_transactions(spark, NUM_ROWS)), "second"
    )
    with shuffling_at_most(spark, 25):
        incremental.append_to_star(warehouse, "second")
    assert warehouse.read(FACT).count() == 2 * NUM_ROWS


def test_replay_stages_rows_within_storage_budget(spark):
    replay = Replay(spark)
    replay.of_tables(
        {"keys": spark.range(NUM_ROWS).selectExpr("sha2(string(id), 256) AS key")}
    )
    assert stored_bytes_per_row(replay.inbox.removesuffix("/inbox")) < 45


def test_withdrawal_does_not_shuffle_retained_rows(spark, warehouse, little_memory):
    bronze_tables = generate_transactions(spark)
    source_file_col = F.when(F.col("id") == "5", "bad.csv").otherwise("good.csv")
    bronze_tables["trx_extra_10k"] = bronze_tables["trx_extra_10k"].withColumn(
        "_source_file", source_file_col
    )
    load_silver(warehouse, bronze_tables)
    with shuffling_at_most(spark, 5):
        withdrawal.withdraw_files(
            warehouse, warehouse.read(SILVER).filter("id = 5"), "bad"
        )
        outcomes_df = withdrawal.report_withdrawal_outcomes(warehouse, "bad")
        assert values(outcomes_df, "withdrawn_file", "replacement_file") == [
            ("bad.csv", None)
        ]
    assert warehouse.read(SILVER).count() == NUM_ROWS - 1


def test_merge_actions_are_classified_without_shuffling_silver(
    spark, warehouse, little_memory
):
    load_silver(warehouse, generate_transactions(spark))
    batch = make_bronze_tables(
        spark, make_transaction(id="1", amount="7919"), make_transaction()
    )
    incremental.merge_batch(warehouse, conform(batch), "second")
    with shuffling_at_most(spark, 5):
        action_counts_df = (
            incremental.classify_merge_actions(warehouse, "second")
            .groupBy("merge_action")
            .count()
        )
        assert values(action_counts_df) == [
            ("inserted", 1),
            ("kept", NUM_ROWS - 1),
            ("resent", 1),
        ]


def test_silver_load_repartitions_only_low_volume_months(
    spark, warehouse, little_memory
):
    with shuffling_at_most(spark, 25):
        load_silver(warehouse, generate_transactions(spark))
    monthly_counts_df = warehouse.read(SILVER).groupBy(MONTH_COLUMN).count()
    assert values(monthly_counts_df) == [(197001, 20), (202403, NUM_ROWS - 20)]
    assert len(warehouse.read(SILVER, partitions=[197001]).inputFiles()) == 1


def generate_keys(spark, start_id, num_keys):
    keys_df = spark.range(start_id, start_id + num_keys).selectExpr(
        "id", "sha2(string(id), 256) AS key"
    )
    return materialize(keys_df.coalesce(1))


def test_header_mapped_rows_stay_within_storage_budget(spark, tmp_path):
    rows = (
        make_transaction(id=row_id, amount=row_id * 7919 % 100003)
        for row_id in range(NUM_ROWS)
    )
    lines = (",".join(str(row[column]) for column in TRX_10K.columns) for row in rows)
    write_csv(tmp_path, "made-up.csv", *lines)
    settings = replace(DEFAULTS, sources=(TRX_10K,), bind_by_header=True)
    with scope(spark):
        bronze_df = read_landing_as_bronze(spark, str(tmp_path), settings)[TRX_10K.name]
        assert sorted(map(int, values(bronze_df, "id"))) == list(range(NUM_ROWS))
        assert stored_bytes_per_row(bronze_df.inputFiles()[0].rsplit("/", 2)[0]) < 18


def test_candidate_matching_avoids_shuffling_much_larger_table(spark, little_memory):
    existing_df = generate_keys(spark, 0, 5 * NUM_ROWS)
    batch_df = generate_keys(spark, -4990, 5000)
    with shuffling_at_most(spark, 10):
        assert values(
            dedup.find_candidate_matches(existing_df, batch_df, F.col("key")), "id"
        ) == list(range(10))


def test_marked_rows_are_read_without_shuffle_despite_many_duplicate_keys(
    spark, little_memory
):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", f"nullif(id % {NUM_ROWS - 8000}, 0) AS key"
    )
    marked_df = dedup.mark_first_per_key(df, F.col("key"), [F.asc("id")])
    with shuffling_at_most(spark, 0):
        actual = values(marked_df, "id", dedup.IS_FIRST)
    assert actual == [(row_id, row_id < NUM_ROWS - 8000) for row_id in range(NUM_ROWS)]


def test_duplicate_fact_keys_are_rejected_without_shuffling_existing_rows(
    spark, warehouse, little_memory
):
    columns = [
        f"key AS {KEY_COLUMN}",
        "20240309 AS date_sk",
        f"202403 AS {MONTH_COLUMN}",
    ]
    existing_df = generate_keys(spark, 0, 5 * NUM_ROWS)
    batch_df = generate_keys(spark, -4997, 5000)
    warehouse.replace(FACT, existing_df.selectExpr(*columns), partition_by=MONTH_COLUMN)
    with shuffling_at_most(spark, 12), pytest.raises(DuplicateKeysError) as exc_info:
        incremental._validate_added_keys(warehouse, batch_df.selectExpr(*columns))
    assert exc_info.value.key_count == 3


def test_merge_with_many_resent_rows_joins_keys_only_once(
    spark, warehouse, little_memory
):
    load_silver(warehouse, generate_transactions(spark))
    with shuffling_at_most(spark, 90):
        incremental.merge_batch(
            warehouse, conform(generate_transactions(spark, NUM_ROWS - 5000)), "second"
        )
    assert values(warehouse.read(SILVER), "id") == list(range(2 * NUM_ROWS - 5000))
    assert values(warehouse.read(COPIES), "id") == list(
        range(NUM_ROWS - 5000, NUM_ROWS)
    )


def test_candidate_matching_avoids_shuffling_much_larger_batch(spark, little_memory):
    existing_df = generate_keys(spark, -4990, 5000)
    batch_df = generate_keys(spark, 0, 5 * NUM_ROWS)
    with shuffling_at_most(spark, 10):
        assert values(
            dedup.find_candidate_matches(existing_df, batch_df, F.col("key")), "id"
        ) == list(range(10))


def test_silver_load_shuffles_duplicates_only_once(spark, warehouse, little_memory):
    bronze_tables = generate_transactions(spark)
    source_df = bronze_tables["trx_extra_10k"]
    bronze_tables["trx_extra_10k"] = source_df.union(source_df.filter("id < 5000"))
    with shuffling_at_most(spark, 50):
        load_silver(warehouse, bronze_tables)
    assert values(warehouse.read(SILVER), "id") == list(range(NUM_ROWS))
    assert values(warehouse.read(COPIES), "id") == list(range(5000))
