"""Tests for dimension surrogate keys and fact table validation."""

from datetime import date

import pytest

from tallyhouse.errors import ValidationError
from tallyhouse.plans.conform import conform, build_silver_rows
from tallyhouse.plans.dimensions import (
    DIM_DATE,
    LOCATION,
    extend_calendar_for_silver,
    build_date_dimension,
    extend_dimensions,
    renumber_dimensions,
)
from tallyhouse.plans.marts import TOP_CITIES
from tallyhouse.plans.silver import SILVER
from tallyhouse.plans.star import (
    FACT,
    STAR_CHECKS,
    Star,
    build_ad_hoc_star,
    fact_rows,
    load_star,
)
from tallyhouse.reports.labels import merge_typo_labels
from tallyhouse.reports.links import audit_links
from tallyhouse.settings import Calendar
from tests.support import (
    make_bronze_tables,
    crash_before_publishing,
    frame,
    get_physical_plan,
    make_transaction,
    values,
)


def make_cities_df(spark, *cities):
    rows = [("Fail", None, city) for city in cities]
    return frame(spark, rows, "status string, card_type string, city string")


def test_extend_dimensions_continues_from_max_key_and_writes_only_for_new_labels(
    spark, warehouse
):
    existing_df = frame(
        spark, [(9, "Qom"), (2, "Gone")], "location_id bigint, city_name string"
    )
    warehouse.replace(LOCATION.table, existing_df)
    for _ in range(2):
        extend_dimensions(
            warehouse, make_cities_df(spark, "É", "Qom", "a", "Z", "Z", "", None)
        )
    expected = [(2, "Gone"), (9, "Qom"), (10, "Z"), (11, "a"), (12, "É")]
    assert values(warehouse.read(LOCATION.table)) == expected
    versions = {table: warehouse.version(table) for table in warehouse.tables()}
    assert versions == {"dim_card": 1, "dim_location": 2, "dim_status": 1}


def test_date_dimension_supports_custom_range_and_weekend(spark):
    calendar = Calendar(date(2024, 12, 27), date(2024, 12, 30), weekend=(4,))
    assert values(
        build_date_dimension(spark, calendar), "date_sk", "week_of_year", "is_weekend"
    ) == [
        (20241227, 52, True),
        (20241228, 52, False),
        (20241229, 52, False),
        (20241230, 1, False),
    ]


def test_orphans_only_warn_but_join_fanout_blocks_publishing(
    spark, warehouse, as_if_large
):
    rows = [make_transaction(), make_transaction(time="2099-01-01 10:30:00", city=" ")]
    warehouse.replace(
        SILVER, build_silver_rows(conform(make_bronze_tables(spark, *rows)))
    )
    load_star(warehouse)
    expected_keys = [(20240309, 504, 1), (None, 1030, None)]
    assert (
        values(warehouse.read(FACT), "date_sk", "time_id", "location_id")
        == expected_keys
    )
    warnings_df = warehouse.read(STAR_CHECKS).filter("verdict <> 'ok'")
    assert values(warnings_df) == [
        ("orphans_date_sk", 1, "warn"),
        ("orphans_location_id", 1, "warn"),
    ]
    assert warehouse.read(DIM_DATE).count() == 731

    duplicate_city_df = frame(
        spark, [(2, "Qom")], "location_id bigint, city_name string"
    )
    warehouse.append(LOCATION.table, duplicate_city_df)
    with pytest.raises(ValidationError, match="row_difference is 1"):
        load_star(warehouse)
    assert (
        values(warehouse.read(FACT), "date_sk", "time_id", "location_id")
        == expected_keys
    )


def test_calendar_extends_only_to_contiguous_years(spark):
    dates = [(date(year, 6, 1),) for year in (1970, 2022, 2023, 2026, 2028)]
    silver_df = frame(spark, [*dates, (None,)], "transaction_date date")
    extended_calendar = extend_calendar_for_silver(silver_df, Calendar(weekend=(4,)))
    assert extended_calendar == Calendar(
        date(2022, 1, 1), date(2026, 12, 31), weekend=(4,)
    )


def test_link_audit_detects_swapped_and_dangling_foreign_keys(spark, warehouse):
    rows = [
        make_transaction(city=city) for city in ("Ahvaz", "Karaj", "Qom", "Yazd", None)
    ]
    warehouse.replace(
        SILVER, build_silver_rows(conform(make_bronze_tables(spark, *rows)))
    )
    load_star(warehouse)
    renumbered = [(2, "Ahvaz"), (1, "Karaj"), (3, "Qom")]
    schema = "location_id bigint, city_name string"
    warehouse.replace(LOCATION.table, frame(spark, renumbered, schema))
    assert values(audit_links(warehouse.read(SILVER), Star.stored(warehouse))) == [
        ("dim_card", 1, 5, 0, 0, 0, "ok"),
        ("dim_date", 731, 5, 0, 0, 0, "ok"),
        ("dim_location", 3, 3, 1, 1, 2, "fail"),
        ("dim_status", 1, 5, 0, 0, 0, "ok"),
        ("dim_time", 1440, 5, 0, 0, 0, "ok"),
    ]


def test_spelling_is_merged_into_similar_label_only_if_much_rarer(spark):
    cities = ["Karaj"] * 40 + ["Karja"] * 2 + ["Maraj"] * 3 + ["Yazd"]
    rows = [make_transaction(id=str(i), city=city) for i, city in enumerate(cities)]
    star = build_ad_hoc_star(
        build_silver_rows(conform(make_bronze_tables(spark, *rows)))
    )
    ranked_df = TOP_CITIES.build(merge_typo_labels(star, LOCATION))
    assert values(ranked_df, "city_name", "total_txns") == [
        ("Karaj", 42),
        ("Maraj", 3),
        ("Yazd", 1),
    ]


def test_typos_merge_transitively_and_valid_cities_are_preserved(spark):
    """Ethrn is three edits from Tehran; Tohrun is two but too frequent to merge; Mehran is trusted."""
    counts = {
        "Tehran": 900,
        "Tehrn": 40,
        "Teharn": 3,
        "Ethrn": 2,
        "Tohrun": 30,
        "Mehran": 5,
    }
    cities = [city for city, count in counts.items() for _ in range(count)]
    rows = [make_transaction(id=str(i), city=city) for i, city in enumerate(cities)]
    star = build_ad_hoc_star(
        build_silver_rows(conform(make_bronze_tables(spark, *rows)))
    )
    trusted_df = frame(spark, [(1, "Mehran")], "location_id bigint, city_name string")
    ranked_df = TOP_CITIES.build(merge_typo_labels(star, LOCATION, trusted_df))
    expected = [("Mehran", 5), ("Tehran", 945), ("Tohrun", 30)]
    assert values(ranked_df, "city_name", "total_txns") == expected


def test_crash_during_renumbering_preserves_existing_star(spark, warehouse):
    for cities in (["Qom"], ["Qom", "Ahvaz"]):
        rows = [make_transaction(city=city) for city in cities]
        warehouse.replace(
            SILVER, build_silver_rows(conform(make_bronze_tables(spark, *rows)))
        )
        if not warehouse.exists(FACT):
            load_star(warehouse, renumber_dimensions)
    with crash_before_publishing(FACT):
        load_star(warehouse, renumber_dimensions)
    assert values(warehouse.read(LOCATION.table)) == [(1, "Qom")]
    assert values(warehouse.read(FACT), "location_id") == [1]


def test_fact_scans_silver_once_even_without_broadcastable_dimensions(
    spark, warehouse, as_if_large
):
    rows = [make_transaction(city=city) for city in ("Ahvaz", "Qom", None)]
    warehouse.replace(
        SILVER, build_silver_rows(conform(make_bronze_tables(spark, *rows)))
    )
    load_star(warehouse)
    fact_df = fact_rows(warehouse.read(SILVER), Star.stored(warehouse).tables)
    assert get_physical_plan(fact_df).count("FileScan parquet [transaction_key") == 1
    assert values(fact_df, "location_id") == [1, 2, None]
