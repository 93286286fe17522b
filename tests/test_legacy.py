"""Tests for legacy loads: strict mode, schema enforcement and surrogate keys."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaConflictError
from tallyhouse.plans.legacy import REJECT_LOG, load_legacy_silver, log_rejects
from tallyhouse.settings import TRX_EXTRA_10K, TRX_SMALL
from tests.support import (
    assert_same_rows,
    make_bronze_tables,
    run_sql_file,
    make_transaction,
    values,
)


def test_strict_mode_fails_on_unparsable_time_and_leaves_table_unchanged(
    spark, warehouse
):
    def load(time):
        bronze_df = make_bronze_tables(spark, make_transaction(time=time))[
            TRX_EXTRA_10K.name
        ]
        return load_legacy_silver(warehouse, TRX_EXTRA_10K, bronze_df, strict=True)

    assert "ingested_at" in load(None).columns
    with pytest.raises(PySparkException, match="unparsable time: never"):
        load("never")
    assert values(warehouse.read("legacy_silver_trx_extra_10k"), "date") == [None]


def test_appends_rejects_and_overwrites_accepted_rows_with_schema_enforcement(
    spark, warehouse
):
    rows = [make_transaction(time=None, amount=amount) for amount in ("-9e9", "9e9")]
    bronze_df = make_bronze_tables(spark, trx_small=rows)[TRX_SMALL.name]
    for _ in range(2):
        log_rejects(warehouse, TRX_SMALL, bronze_df)
    with pytest.raises(SchemaConflictError):
        log_rejects(warehouse, TRX_SMALL, bronze_df.withColumn("channel", F.lit("web")))
    assert (
        values(warehouse.read(REJECT_LOG), "reject_reason")
        == ["amount_out_of_range"] * 2
    )
    assert values(warehouse.read("legacy_accepted_trx_small"), "amount") == ["-9e9"]


def test_fact_rows_have_unique_surrogate_keys(results, data_dirs):
    rows = [dict(row) for row in results.rows("legacy_fact_row_keyed")]
    assert len({row.pop("transaction_sk") for row in rows} - {None}) == len(rows)
    assert_same_rows(rows, run_sql_file(data_dirs["odd"], "legacy_fact_values"))
