"""Tests that interrupted full runs, merges and streams neither lose nor duplicate rows."""

import os
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.errors import EmptyColumnsError, ValidationError
from tallyhouse.plans.dimensions import DIM_DATE, LOCATION
from tallyhouse.plans.full_run import run_warehouse, update_warehouse
from tallyhouse.plans.incremental import append_to_star
from tallyhouse.plans.marts import DAILY_CITY_CARD, MARTS, TOP_CITIES, load_marts
from tallyhouse.plans.population import POPULATION
from tallyhouse.plans.promotion import SUGGESTIONS
from tallyhouse.plans.silver import COPIES, QUARANTINE, SILVER
from tallyhouse.plans.star import FACT
from tallyhouse.settings import WITH_FEES, Calendar
from tallyhouse.streaming import totals
from tallyhouse.streaming.loads import start_bronze, start_warehouse
from tallyhouse.streaming.micro_batches import Progress
from tests.support import (
    STAGING_SCHEMA,
    crash_before_publishing,
    frame,
    values,
    write_csv,
)

MONDAY_LINES = [
    "success,2024-03-04 09:00:00,visa,Qom,10,1",
    "fail,2024-03-01 09:00:00,visa,Qom,20,2",
    "fail,never,visa,Qom,30,3",
]
TUESDAY_LINES = [
    "succeed,2024-03-04 09:00:00,vsa,qom,10,1",
    "fail,2024-03-04 09:30:00,visa,Ahvaz,40,4",
    "fail,2024-03-05 09:00:00,visa,Qom,50,5",
    "fail,2024-03-05 09:00:00,visa,Qom,,6",
]


def assert_both_days_are_loaded_once(warehouse):
    assert values(warehouse.read(SILVER), "id") == [1, 2, 4, 5]
    assert values(warehouse.read(COPIES), "id") == [1]
    assert values(warehouse.read(QUARANTINE), "id") == [3, 6]
    assert values(warehouse.read(LOCATION.table)) == [(1, "Qom"), (2, "Ahvaz")]
    expected_locations = [(1, 1), (2, 1), (4, 2), (5, 1)]
    assert (
        values(warehouse.read(FACT), "source_id", "location_id") == expected_locations
    )


def test_full_run_resumes_and_next_run_preserves_surrogate_keys(
    spark, tmp_path, capsys
):
    landing_dir = write_csv(tmp_path / "landing", "monday.csv", *MONDAY_LINES)
    warehouse_dir = str(tmp_path / "warehouse")
    with crash_before_publishing(FACT):
        run_warehouse(spark, landing_dir, warehouse_dir, "monday")
    warehouse = run_warehouse(
        spark, landing_dir, warehouse_dir, "monday", stop_after="star"
    )
    assert warehouse.version(SILVER) == warehouse.version(FACT) == 1

    write_csv(tmp_path / "landing", "tuesday.csv", *TUESDAY_LINES)
    cli.main(["build", landing_dir, warehouse_dir, "tuesday"])
    assert_both_days_are_loaded_once(warehouse)
    cli.main(
        [
            "sql",
            warehouse_dir,
            "SELECT city_name FROM mart_top_cities WHERE rank_by_volume = 1",
        ]
    )
    assert "|Qom " in capsys.readouterr().out


def test_update_recovers_from_crashes_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    monday_dir = write_csv(tmp_path / "first", "monday.csv", *MONDAY_LINES)
    tuesday_dir = write_csv(tmp_path / "second", "tuesday.csv", *TUESDAY_LINES)
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse = run_warehouse(spark, monday_dir, warehouse_dir, "monday")
    files_before = set(warehouse.read(DAILY_CITY_CARD.name).inputFiles())

    for table in (QUARANTINE, COPIES, SILVER, LOCATION.table, FACT, TOP_CITIES.name):
        with crash_before_publishing(table):
            update_warehouse(warehouse, tuesday_dir, "tuesday")
    for _ in range(2):
        update_warehouse(warehouse, tuesday_dir, "tuesday")

    assert_both_days_are_loaded_once(warehouse)
    assert warehouse.read("bronze_trx_10k").count() == len(MONDAY_LINES + TUESDAY_LINES)
    daily_df = warehouse.read(DAILY_CITY_CARD.name)
    expected_totals = [
        (date(2024, 3, day), amount)
        for day, amount in ((1, 20), (4, 10), (4, 40), (5, 50))
    ]
    assert values(daily_df, "full_date", "total_amount") == expected_totals
    (unchanged_file,) = files_before & set(daily_df.inputFiles())
    assert "full_date=2024-03-01" in unchanged_file
    top_cities_df = warehouse.read(TOP_CITIES.name)
    assert values(top_cities_df, "city_name", "total_txns") == [
        ("Ahvaz", 1),
        ("Qom", 3),
    ]

    warehouse.append(SILVER, warehouse.read(SILVER).filter("id = 2"), "smuggled")
    with pytest.raises(ValidationError, match="more than once"):
        append_to_star(warehouse, "smuggled")
    assert warehouse.read(FACT).count() == 4


def test_update_prunes_partitions_of_unaffected_months(spark, tmp_path):
    timestamps = [
        "",
        "1970-01-01 00:00:00",
        "2024-02-29 09:00:00",
        "2099-12-31 09:00:00",
    ]
    extra_lines = [f"fail,{timestamp},visa,Qom,1,9" for timestamp in timestamps]
    monday_dir = write_csv(
        tmp_path / "first", "monday.csv", *MONDAY_LINES, *extra_lines
    )
    warehouse = run_warehouse(spark, monday_dir, str(tmp_path / "warehouse"), "monday")
    # Deliberately corrupt the files in these partitions so that any attempt to read them fails.
    unaffected_partitions = [
        "month=197001",
        "month=202402",
        "month=209912",
        "date=2024-02-29",
    ]
    corrupted_files = [
        file
        for partition in unaffected_partitions
        for file in Path(warehouse.root).glob(f"*/*/*{partition}/*.parquet")
    ]
    for file in corrupted_files:
        file.write_bytes(b"not parquet")

    tuesday_dir = write_csv(
        tmp_path / "second", "tuesday.csv", *TUESDAY_LINES, extra_lines[0]
    )
    update_warehouse(warehouse, tuesday_dir, "tuesday")
    assert len(corrupted_files) == 7
    assert values(warehouse.read(FACT, only="tuesday"), "source_id") == [4, 5]
    assert values(warehouse.read(COPIES), "id") == [1, 9]
    assert values(warehouse.read(TOP_CITIES.name), "total_txns") == [1, 7]


def test_closing_calendar_gap_backfills_fact_date_keys(spark, tmp_path):
    settings = replace(WITH_FEES, calendar=Calendar(grows=True))
    line_2027, line_2026, line_2029 = (
        f"fail,{year}-01-01 09:00:00,visa,Qom,5,9" for year in (2027, 2026, 2029)
    )
    monday_dir = write_csv(
        tmp_path / "first", "monday.csv", *MONDAY_LINES, line_2027, line_2029
    )
    warehouse = run_warehouse(
        spark, monday_dir, str(tmp_path / "warehouse"), "monday", settings
    )
    assert values(warehouse.read(FACT), "date_sk") == [20240301, 20240304, None, None]

    update_warehouse(
        warehouse, write_csv(tmp_path / "next", "next.csv", line_2026), "next", settings
    )
    expected_date_keys = [20240301, 20240304, 20260101, 20270101, None]
    assert values(warehouse.read(FACT), "date_sk") == expected_date_keys
    assert warehouse.read(DIM_DATE).count() == 366 + 3 * 365
    incremental_marts = [values(warehouse.read(mart.name)) for mart in MARTS]
    load_marts(warehouse)
    assert incremental_marts == [values(warehouse.read(mart.name)) for mart in MARTS]


def test_population_check_raises_or_warns_on_empty_city_column(
    warehouse, tmp_path, caplog
):
    landing_dir = write_csv(
        tmp_path / "landing",
        "monday.csv",
        *[line.replace("Qom", "") for line in MONDAY_LINES],
    )
    strict, lenient = (
        replace(WITH_FEES, population_check=mode) for mode in ("refuse", "warn")
    )
    with pytest.raises(EmptyColumnsError) as exc_info:
        update_warehouse(warehouse, landing_dir, "monday", strict)
    assert exc_info.value.columns == [("trx_10k", "city")]
    assert warehouse.tables() == [POPULATION]

    update_warehouse(warehouse, landing_dir, "monday", lenient, with_marts=False)
    assert "trx_10k has no city" in caplog.text and warehouse.read(FACT).count() == 2
    assert (
        values(warehouse.read(POPULATION).filter("alarm"), "column_name")
        == ["city"] * 2
    )


def test_approved_synonyms_apply_to_existing_rows_and_later_loads(
    spark, warehouse, tmp_path
):
    cities = [("Karaj", 1), ("Karaj", 2), ("Karaj", 3), ("Karja", 1), ("Maraj", 4)]
    lines = [
        f"fail,2024-03-01 09:00:00,visa,{city},10,{row_id}" for city, row_id in cities
    ]
    monday_dir = write_csv(tmp_path / "landing", "monday.csv", *lines)
    run_warehouse(spark, monday_dir, warehouse.root, "monday", stop_after="star")
    (tmp_path / "approved.csv").write_text("attribute,label\ncity,Karja")
    cli.main(["suggest", warehouse.root, "--approved", str(tmp_path / "approved.csv")])
    suggestions = values(warehouse.read(SUGGESTIONS), "label", "approved")
    assert suggestions == [("Karja", True), ("Maraj", False)]

    for _ in range(2):
        cli.main(["promote", warehouse.root])
        assert values(warehouse.read(FACT), "location_id") == [1, 1, 1, 3]
        assert values(warehouse.read(COPIES), "city", "id") == [("Karaj", 1)]
    tuesday_dir = write_csv(
        tmp_path / "later", "tuesday.csv", lines[3].replace(",1", ",5")
    )
    update_warehouse(warehouse, tuesday_dir, "tuesday")
    top_cities = values(warehouse.read(TOP_CITIES.name), "city_name", "total_txns")
    assert top_cities == [("Karaj", 4), ("Maraj", 1)]
    assert values(warehouse.read(LOCATION.table)) == [
        (1, "Karaj"),
        (2, "Karja"),
        (3, "Maraj"),
    ]


def test_stream_continues_from_full_run_and_recovers_failed_batch(
    spark, warehouse, tmp_path
):
    landing_dir = write_csv(tmp_path / "landing", "mon day é.csv", *MONDAY_LINES)
    progress = Progress(str(tmp_path / "progress"))
    run_warehouse(spark, landing_dir, warehouse.root, "monday")
    cli.main(["stream", landing_dir, warehouse.root, progress.checkpoint])

    write_csv(tmp_path / "landing", "tuesday.csv", *TUESDAY_LINES)
    one_month_ago = time.time() - 30 * 86_400
    os.utime(tmp_path / "landing/trx_10k/tuesday.csv", (one_month_ago, one_month_ago))
    with crash_before_publishing(FACT):
        start_warehouse(warehouse, landing_dir, progress).awaitTermination()
    start_warehouse(warehouse, landing_dir, progress).awaitTermination()
    assert_both_days_are_loaded_once(warehouse)
    assert warehouse.read("bronze_trx_10k").count() == len(MONDAY_LINES + TUESDAY_LINES)
    assert values(warehouse.read(TOP_CITIES.name), "total_txns") == [1, 3]


def test_stream_maps_columns_by_header_and_splits_backlog_into_batches(
    warehouse, tmp_path
):
    landing_dir = write_csv(tmp_path / "landing", "monday.csv", MONDAY_LINES[0])
    reordered_csv = "city;time;card_type;status;amount;id\nAhvaz;never;visa;fail;5;2"
    (tmp_path / "landing/trx_10k/swapped.csv").write_text(reordered_csv)
    progress = Progress(str(tmp_path / "progress"), max_bytes=1)
    settings = replace(WITH_FEES, bind_by_header=True)
    start_bronze(warehouse, landing_dir, progress, settings).awaitTermination()
    bronze_rows = values(warehouse.read("bronze_trx_10k"), "id", "status", "city")
    assert bronze_rows == [(1, "success", "Qom"), (2, "fail", "Ahvaz")]
    assert warehouse.version("bronze_trx_10k") == 2


def test_running_totals_do_not_double_count_retried_batch(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    progress = Progress(str(tmp_path / "progress"))

    def write_staging_rows(*categories):
        rows = [{"category": category} for category in categories]
        frame(spark, rows, STAGING_SCHEMA).write.mode("append").parquet(input_dir)

    def run_stream():
        staging_df = spark.readStream.schema(STAGING_SCHEMA).parquet(input_dir)
        totals.start_bucket_revenue(warehouse, staging_df, progress).awaitTermination()

    write_staging_rows("Toys", None)
    run_stream()
    write_staging_rows(None, None)
    with crash_before_publishing(totals.MONTHLY_REVENUE):
        run_stream()
    run_stream()
    revenue_df = warehouse.read(totals.MONTHLY_REVENUE)
    assert values(revenue_df, "category", "item_count") == [("Toys", 1), (None, 3)]


def test_running_totals_limit_state_partitions_and_preserve_session_config(
    spark, warehouse, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    frame(spark, [{"category": "Toys"}], STAGING_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    staging_df = session.readStream.schema(STAGING_SCHEMA).parquet(
        str(tmp_path / "inbox")
    )
    query = totals.start_bucket_revenue(
        warehouse, staging_df, Progress(str(tmp_path / "progress"))
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 8
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_hourly_outcomes_are_idempotent_and_include_late_data(spark, warehouse):
    schema = "transaction_date date, hour int, status string, amount decimal(18,2)"
    txn_date = date(2024, 3, 1)
    rows_by_load = {
        "early": [(txn_date, 9, "Fail", 5), (txn_date, 10, None, 1)],
        "late": [(txn_date, 9, "Success", 2)],
    }
    for load_id, rows in rows_by_load.items():
        warehouse.append(SILVER, frame(spark, rows, schema), load_id)
        for _ in range(2):
            totals.add_hourly_outcomes(warehouse, load_id)
    hourly_df = warehouse.read(totals.HOURLY_OUTCOMES)
    assert values(hourly_df) == [(txn_date, 9, 2, 1, 1, 7), (txn_date, 10, 1, 0, 0, 1)]
