"""Results and shuffle sizes for star schemas whose city dimension is too large to broadcast."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import SMALL_TABLE_SETTING, skew_aware_lookup_join
from tallyhouse.plans import marts, star
from tallyhouse.plans.dimensions import LABEL_DIMENSIONS
from tallyhouse.reports.links import star_link_audit
from tallyhouse.sources.scratch import materialize
from tests.support import make_bronze_tables, make_transaction, values
from tests.test_volume import NUM_ROWS, shuffling_at_most

CITIES = [
    f"Misspelt {n}" if n % 10 == 0 else f"Town {n % 101}" for n in range(1, NUM_ROWS)
]

# Shuffle budget per row, smaller than the shuffled size of a transaction key alone.
BYTES_PER_ROW = 60


@pytest.fixture(autouse=True)
def little_memory(spark, as_if_large):
    """Set a broadcast threshold that fits the town names but not all the misspellings."""
    spark.conf.set(SMALL_TABLE_SETTING, 64_000)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write one month of synthetic transactions. Row n has amount n; only row 0 has a null city."""
    output_dir = tmp_path_factory.mktemp("labels")
    tables = dict(make_bronze_tables(spark, make_transaction()))
    generated_df = spark.range(0, NUM_ROWS, numPartitions=2).selectExpr(
        "string(id) AS id",
        "string(id) AS amount",
        "concat('Card ', id % 7) AS card_type",
        "if(id % 10 = 0, concat('Misspelt ', nullif(id, 0)), concat('Town ', id % 101)) AS city",
        "format_string('2024-03-%02d 05:04:00', id % 29 + 1) AS time",
    )
    defaults_df = tables["trx_extra_10k"].drop(*generated_df.columns)
    tables["trx_extra_10k"] = generated_df.crossJoin(F.broadcast(defaults_df))
    for dim in LABEL_DIMENSIONS:
        member_df = spark.range(1, 2).selectExpr(
            f"id AS {dim.key}", f"'Unused' AS {dim.label}"
        )
        tables[f"stored_{dim.table}"] = member_df
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_matches_plain_join_for_hot_rare_unmatched_and_null_keys(
    spark, how
):
    spark.conf.set(SMALL_TABLE_SETTING, 100)
    df = spark.range(300).selectExpr(
        "id",
        "if(id % 3 = 0, nullif(id % 50, 3), 0) AS a",
        "if(id % 4 = 0, nullif(id % 70, 8), 1) AS b",
    )
    keys_df = spark.range(40)
    lookups = {
        key: materialize(keys_df.selectExpr(f"id AS {key}", f"-id AS {key}2"))
        for key in "ab"
    }
    key_counts = {key: df.groupBy(key).count() for key in lookups}
    expected_df = df.join(lookups["a"], "a", how).join(lookups["b"], "b", how)
    assert values(skew_aware_lookup_join(df, lookups, key_counts, how)) == values(
        expected_df
    )


def test_hashed_key_lookup_avoids_fact_shuffle(spark, data_dir):
    with shuffling_at_most(spark, BYTES_PER_ROW):
        actual = values(
            star.fact_hashed_keys(spark, data_dir), "amount", "location_key"
        )
    assert actual == list(
        enumerate([None, *(sha256(city.encode()).hexdigest() for city in CITIES)])
    )


def test_daily_totals_shuffle_only_for_aggregation_and_write(spark, data_dir):
    warehouse = star.create_warehouse_for_star(spark, data_dir)
    star.load_star(warehouse)
    with shuffling_at_most(spark, 100):
        marts.load_marts(warehouse)
    daily_df = warehouse.read(marts.DAILY_CITY_CARD.name)
    actual = values(daily_df, "total_amount", "city_name", "txn_count")
    assert actual == [(amount, city, 1) for amount, city in enumerate(CITIES, 1)]


def test_link_audit_avoids_fact_shuffle(spark, data_dir):
    with shuffling_at_most(spark, 100):
        audit = {
            row.dimension: row[1:] for row in star_link_audit(spark, data_dir).collect()
        }
    assert audit["dim_location"] == (len(set(CITIES)) + 1, NUM_ROWS - 1, 1, 0, 0, "ok")
    assert [verdict for *_, verdict in audit.values()] == ["ok"] * 5


def test_calendar_extension_avoids_fact_shuffle(spark, data_dir):
    with shuffling_at_most(spark, BYTES_PER_ROW):
        yearly_df = star.calendar_extension(spark, data_dir)
        actual = values(yearly_df, "year", "fact_rows", "total_amount")
    assert actual == [(2024, NUM_ROWS, sum(range(NUM_ROWS))), (2025, 0, 0)]


def test_dimension_renumbering_avoids_fact_shuffle(spark, data_dir):
    with shuffling_at_most(spark, BYTES_PER_ROW):
        members_df = star.gold_star_rebuild(spark, data_dir)
    actual = values(
        members_df.filter("dimension = 'location'"), "member_id", "label", "fact_rows"
    )
    assert actual == [
        (n, city, CITIES.count(city)) for n, city in enumerate(sorted({*CITIES}), 1)
    ]


def test_star_validation_avoids_fact_shuffle(spark, data_dir):
    with shuffling_at_most(spark, BYTES_PER_ROW):
        checks = dict(
            values(star.gold_validation(spark, data_dir), "check_name", "observed")
        )
    names = ["fact_rows", "duplicate_keys", "orphans_location_id", "rows_dim_location"]
    assert [checks[name] for name in names] == [NUM_ROWS, 0, 1, len(set(CITIES)) + 1]
