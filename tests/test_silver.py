"""Tests for row routing and failure conditions in the silver load."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeysError
from tallyhouse.plans import silver
from tallyhouse.plans.conform import (
    KEY_COLUMN,
    MONTH_COLUMN,
    conform,
    convert_currency,
    build_silver_rows,
)
from tallyhouse.plans.incremental import merge_accepted
from tallyhouse.plans.silver import (
    COPIES,
    QUARANTINE,
    SILVER,
    load_silver,
    load_silver_strict,
    route_rows,
)
from tallyhouse.settings import DEFAULTS, TRX_EXTRA_10K
from tests.support import (
    make_bronze_tables,
    ingestion_timestamp,
    make_transaction,
    values,
)

# Deliberate key collision: the second row has a null time, but its city embeds the first row's time.
_DATED_ROW = make_transaction()
_DELIMITER_COLLISION_ROW = make_transaction(time=None, city="Qom||2024-03-09||5||4||0")


def test_each_row_is_routed_to_exactly_one_table(spark, warehouse):
    bronze = make_bronze_tables(
        spark,
        make_transaction(
            status=" SUCCEED",
            ingested_at=ingestion_timestamp(2),
            _source_file="again.csv",
        ),
        make_transaction(),
        make_transaction(amount="junk", id=None),
        trx_99=[
            make_transaction(
                status="failed", time="05:04 2024-03-09", amount=12.5, id=7
            )
        ],
    )
    load_silver(warehouse, bronze, run_time=ingestion_timestamp(20))
    hash_inputs = [
        "trx_99||7||Fail||Nano||Qom||2024-03-09||5||4||0||12.50",
        "trx_extra_10k||7||Success||Nano||Qom||2024-03-09||5||4||0||12.50",
    ]
    expected = sorted(
        (sha256(text.encode()).hexdigest(), "first.csv") for text in hash_inputs
    )
    assert values(warehouse.read(SILVER), KEY_COLUMN, "_source_file") == expected
    assert values(warehouse.read(COPIES), "_source_file") == ["again.csv"]
    assert values(warehouse.read(QUARANTINE), "reject_reason") == ["missing_amount"]
    for table in (SILVER, QUARANTINE):
        assert set(values(warehouse.read(table), F.unix_seconds("ingested_at"))) == {
            ingestion_timestamp(20).timestamp()
        }


def test_duplicate_keys_after_deduplication_block_publishing(
    spark, warehouse, monkeypatch
):
    def mark_all_as_first(df, *_):
        return df.withColumn(silver.IS_FIRST, F.lit(True))

    monkeypatch.setattr(silver, "mark_first_per_key", mark_all_as_first)
    with pytest.raises(DuplicateKeysError):
        load_silver(
            warehouse, make_bronze_tables(spark, make_transaction(), make_transaction())
        )
    assert warehouse.tables() == []


def test_strict_load_publishes_only_without_duplicates(spark, warehouse):
    load_silver_strict(warehouse, make_bronze_tables(spark, make_transaction(id="1")))
    with pytest.raises(DuplicateKeysError) as exc_info:
        load_silver_strict(
            warehouse, make_bronze_tables(spark, *[make_transaction(id="2")] * 3)
        )
    assert exc_info.value.key_count == 1
    assert values(warehouse.read(SILVER), "id") == [1]
    assert warehouse.version(QUARANTINE) == 1


def test_currency_conversion_runs_before_amount_validation(spark):
    usd_source = replace(TRX_EXTRA_10K, adjust=convert_currency(20_000))
    bronze = make_bronze_tables(
        spark, make_transaction(amount="0.005"), make_transaction(amount="250.01")
    )
    conformed_df = conform(bronze, DEFAULTS.with_source(usd_source))
    assert values(conformed_df, "amount", "reject_reason") == [
        (Decimal(200), None),
        (Decimal(5_000_200), "amount_out_of_range"),
    ]


@pytest.mark.parametrize(
    "stored, sent",
    [(_DATED_ROW, _DELIMITER_COLLISION_ROW), (_DELIMITER_COLLISION_ROW, _DATED_ROW)],
)
def test_merge_detects_existing_key_regardless_of_date(
    spark, warehouse, as_if_large, stored, sent
):
    warehouse.replace(
        SILVER,
        build_silver_rows(conform(make_bronze_tables(spark, stored))),
        partition_by=MONTH_COLUMN,
    )
    late_row = make_transaction(id="8")
    recent_row = make_transaction(id="9", time="2025-01-01 00:00:00")
    merge_accepted(
        warehouse,
        route_rows(conform(make_bronze_tables(spark, sent, late_row, recent_row))),
        "second",
    )
    assert values(warehouse.read(SILVER, only="second"), "id") == [8, 9]
    assert values(warehouse.read(COPIES), "id") == [7]
