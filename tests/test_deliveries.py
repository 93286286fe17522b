"""Tests for repairing malformed files and detecting missing ones. All corruption is synthetic."""

from datetime import date, timedelta

from tallyhouse.plans.realign import realign_lines, build_repair_report
from tallyhouse.reports.deliveries import monitor_daily_volumes
from tallyhouse.reports.raw_values import match_columns_to_history
from tests.support import (
    HEADER,
    LINES_SCHEMA,
    make_bronze_tables,
    make_export_lines,
    frame,
    ingestion_timestamp,
    make_transaction,
    values,
)

LINE = 'fail,2024-03-09 05:04:00,nano,"Qom, North",1.5,7'
SWAPPED_HEADER = "ID,time, card_type,city,status,amount,channel"


def test_realign_restores_declared_column_layout(spark, as_if_large):
    swapped_lines = make_export_lines(
        "swapped.csv",
        "trx_10k",
        1,
        "",
        SWAPPED_HEADER,
        '7,2024-03-09 05:04:00,nano,"Qom, North",fail,1.5,web',
        "7;2024-03-09 05:04:00;nano;Qom, North;fail;1.5;web",
        SWAPPED_HEADER,
        "7",
    )
    aligned_lines = make_export_lines(
        "sound.csv", "trx_10k", 1, "what,is,this", LINE, "a;b,,,,,"
    )
    unknown_source_lines = make_export_lines("other.csv", "trx_other", 1, HEADER, LINE)
    lines_df = frame(
        spark, swapped_lines + aligned_lines + unknown_source_lines, LINES_SCHEMA
    )

    sorted_rows = values(realign_lines(lines_df), "file_name", "line_no", "line_text")
    realigned = [text for _, _, text in sorted_rows]
    assert realigned[:3] == ["what,is,this", LINE, "a;b,,,,,"]
    assert realigned[3:] == [
        "status,time, card_type,city,amount,ID",
        LINE,
        LINE,
        "",
        ",,,,,7",
    ]
    assert values(build_repair_report(lines_df).drop("source_system")) == [
        ("sound.csv", 2, 0, 1, 1),
        ("swapped.csv", 4, 4, 0, 2),
    ]


def test_realign_accepts_fees_as_header_alias(spark):
    header = (
        "fees,id,status,time,card_type,city,amount,discount,balance_before,is_weekend"
    )
    lines = make_export_lines(
        "fees.csv", "trx_extra_10k", 1, header, "65,7,,,,,9,0,1,no"
    )
    realigned_df = realign_lines(frame(spark, lines, LINES_SCHEMA)).filter(
        "NOT is_header"
    )
    assert values(realigned_df, "line_text") == ["7,,,,,9,65,0,1,no"]


def test_alerts_on_missing_low_and_high_daily_volumes(spark):
    rows_per_day = [50, 55, 45, 0, 50, 10, 50, 200]
    rows = [
        make_transaction(ingested_at=ingestion_timestamp(day))
        for day, count in enumerate(rows_per_day, 1)
        for _ in range(count)
    ]
    low_volume_rows = [make_transaction(ingested_at=ingestion_timestamp(9))]
    volumes_df = monitor_daily_volumes(
        make_bronze_tables(spark, *rows, trx_small=low_volume_rows)
    )
    expected_alerts = {4: "missing", 6: "low", 8: "high", 9: "missing"}
    assert values(volumes_df.dropna(subset="alert"), "load_date", "alert") == [
        (date(2025, 1, day), alert) for day, alert in expected_alerts.items()
    ]


def test_alerts_on_every_day_of_long_outage_but_not_after_recovery(spark):
    days = [*range(10), *range(40, 60)]
    rows = [
        make_transaction(ingested_at=ingestion_timestamp(1) + timedelta(day))
        for day in days
    ] * 30
    alerts_df = monitor_daily_volumes(make_bronze_tables(spark, *rows)).dropna(
        subset="alert"
    )
    assert values(alerts_df, "load_date", "alert") == [
        (date(2025, 1, 1) + timedelta(day), "missing") for day in range(10, 40)
    ]


def test_distinguishes_swapped_columns_from_unseen_values(spark):
    history = make_bronze_tables(
        spark, *[make_transaction()] * 3, make_transaction(card_type="qom")
    )
    swapped_row = make_transaction(
        card_type=" QOM", city="Nano", _source_file="swapped.csv"
    )
    unseen_row = make_transaction(
        status=None, card_type="new", city="Yazd", _source_file="novel.csv"
    )
    matches_df = match_columns_to_history(
        make_bronze_tables(spark, swapped_row, unseen_row), history
    )
    assert values(
        matches_df, "file_name", "column_name", "looks_like", "is_misplaced"
    ) == [
        ("novel.csv", "card_type", "card_type", False),
        ("novel.csv", "city", "city", False),
        ("swapped.csv", "card_type", "city", True),
        ("swapped.csv", "city", "card_type", True),
        ("swapped.csv", "status", "status", False),
    ]
