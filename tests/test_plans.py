"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyhouse.plans.conform import read_conformed, read_transactions
from tallyhouse.reports.discounts import bucket_revenue
from tallyhouse.reports.transactions import amount_by_status
from tests.support import get_physical_plan


@pytest.fixture
def data_dir(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield str(data_root / "sf0.001")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_conform_avoids_shuffle_and_parses_timestamps_once(spark, data_dir):
    plan = get_physical_plan(
        read_conformed(spark, data_dir).filter("reject_reason IS NULL")
    )
    assert "Exchange" not in plan
    assert plan.count("as timestamp_ntz") == 4


def test_deduplication_starts_map_side_and_shuffles_once(spark, data_dir):
    plan = get_physical_plan(read_transactions(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "Partial" in plan.partition("Exchange")[2]


def test_status_report_skips_key_hashing_and_prunes_unused_columns(spark, data_dir):
    report_df = amount_by_status(spark, data_dir)
    assert "sha2" not in get_physical_plan(report_df)
    assert not get_scanned_columns(report_df) & {
        "_source_file",
        "discount",
        "balance_before",
        "is_weekend",
    }


def test_discount_report_scans_only_two_columns(spark, data_dir):
    assert get_scanned_columns(bucket_revenue(spark, data_dir)) == {
        "discount_in_percent",
        "final_price",
    }
