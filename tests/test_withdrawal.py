"""Tests for withdrawing ingested source files from the silver layer."""

from tallyhouse.plans.silver import COPIES, QUARANTINE, SILVER, load_silver
from tallyhouse.plans.withdrawal import (
    WITHDRAWN,
    find_suspect_files,
    withdraw_files,
    report_withdrawal_outcomes,
)
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    make_bronze_tables,
    crash_before_publishing,
    ingestion_timestamp,
    make_transaction,
    values,
)


def make_delivery_rows(file_name, day, *ids):
    return [
        make_transaction(
            id=row_id, _source_file=file_name, ingested_at=ingestion_timestamp(day)
        )
        for row_id in ids
    ]


def test_withdrawal_promotes_duplicates_and_recovers_from_crashes(
    spark, warehouse, as_if_large
):
    bronze_tables = make_bronze_tables(
        spark,
        *make_delivery_rows("early.csv", 1, "1", "4", "5", "6", None),
        *make_delivery_rows("bad.csv", 2, "1", "2", "3", "3", None, None),
        *make_delivery_rows("resent.csv", 3, "2", "2"),
    )
    load_silver(warehouse, bronze_tables)
    suspect_files_df = find_suspect_files(warehouse)
    assert values(suspect_files_df, "_source_file") == ["bad.csv"]

    for table in (WITHDRAWN, QUARANTINE, SILVER, COPIES):
        with crash_before_publishing(table):
            withdraw_files(warehouse, suspect_files_df, "mistake")
    for _ in range(2):
        withdraw_files(warehouse, suspect_files_df, "mistake")

    assert values(warehouse.read(SILVER), "id") == [1, 2, 4, 5, 6]
    assert values(warehouse.read(COPIES), "id", "_source_file") == [(2, "resent.csv")]
    assert values(warehouse.read(QUARANTINE), "_source_file") == ["early.csv"]
    source_tables = values(warehouse.read(WITHDRAWN), "taken_from")
    assert source_tables == sorted([SILVER, COPIES, QUARANTINE] * 2)
    outcomes_df = report_withdrawal_outcomes(warehouse, "mistake")
    assert values(outcomes_df, "replacement_file") == ["resent.csv", None]


def test_withdrawal_matches_fresh_load_without_withdrawn_file(
    spark, warehouse, tmp_path
):
    retained_rows = [
        make_transaction(
            _source_file="z.csv", ingested_at=ingestion_timestamp(2), discount=2
        ),
        make_transaction(
            _source_file="a.csv", ingested_at=ingestion_timestamp(9), discount=9
        ),
        make_transaction(
            id="8",
            _source_file="a.csv",
            ingested_at=ingestion_timestamp(9),
            field=5,
            discount=1,
        ),
        make_transaction(
            id="8",
            _source_file="b.csv",
            ingested_at=ingestion_timestamp(9),
            field=4,
            discount=3,
        ),
    ]
    load_silver(
        warehouse,
        make_bronze_tables(
            spark, *make_delivery_rows("bad.csv", 1, "7", "8", None), *retained_rows
        ),
    )
    withdraw_files(warehouse, find_suspect_files(warehouse), "mistake")
    fresh_warehouse = Warehouse(spark, tmp_path / "fresh")
    load_silver(fresh_warehouse, make_bronze_tables(spark, *retained_rows))
    assert values(warehouse.read(SILVER), "_source_file") == ["b.csv", "z.csv"]
    for table in (SILVER, COPIES, QUARANTINE):
        actual_df, expected_df = (
            wh.read(table).drop("ingested_at") for wh in (warehouse, fresh_warehouse)
        )
        assert values(actual_df) == values(expected_df)
