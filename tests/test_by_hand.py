"""Tests for reports and marts on small synthetic inputs, against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import marts
from tallyhouse.plans.star import build_ad_hoc_star
from tallyhouse.reports import discounts
from tallyhouse.reports.baskets import (
    summarize_baskets_by_bucket,
    compute_cohort_retention,
)
from tallyhouse.reports.confounders import compute_lift_intervals
from tallyhouse.reports.deliveries import profile_fee_candidates
from tallyhouse.reports.raw_values import profile_unparsable_values
from tallyhouse.reports.transactions import count_debtors
from tests.support import (
    STAGING_SCHEMA,
    make_bronze_tables,
    frame,
    make_transaction,
    values,
)

PURCHASE_SCHEMA = STAGING_SCHEMA.replace("purchase_date string", "purchase_date date")
FRIDAY = date(2024, 3, 8)
SATURDAY = date(2024, 3, 9)
MAY_DAY = date(2024, 5, 1)
NONE, LOW, MEDIUM, HIGH = (
    f"{level} discount" for level in ("No", "Low", "Medium", "High")
)


def to_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect sorted rows, converting decimals to floats to keep expected values concise."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in values(df, *columns)
    ]


@pytest.fixture(scope="module")
def purchases(spark):
    rows = [
        ("ann", "p", "Toys", 100, 0, 100, "Card", FRIDAY),
        ("ann", "p", "Toys", 100, 10, 90, "Card", FRIDAY),
        ("ann", "p", "Toys", 80, 25, 60, "Cash", MAY_DAY),
        ("bob", "p", "Toys", 200, 0, 200, "Card", FRIDAY),
        ("bob", "p", "Books", 25, 20, 20, "Card", SATURDAY),
        ("cem", "p", "Books", 60, 50, 30, "Card", SATURDAY),
    ]
    return frame(spark, rows, PURCHASE_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    rows = [
        ("Success", "Nano", "Qom", FRIDAY, 9, 10, 1),
        ("Success", "Nano", "Qom", FRIDAY, 9, 15, 2),
        ("Fail", "Nano", "Qom", SATURDAY, 9, -5, None),
        ("Pending", None, "Qom", SATURDAY, 23, 40, None),
        ("Fail", "Nano", "Yazd", None, None, 7, None),
        (None, "Nano", "Yazd", FRIDAY, 9, 1000, None),
    ]
    silver_df = frame(
        spark,
        rows,
        "status string, card_type string, city string, transaction_date date, hour int, "
        "amount decimal(18,2), fees decimal(18,2), discount int, balance_before int",
    )
    return build_ad_hoc_star(silver_df.selectExpr("*", "0 AS minute"))


@pytest.mark.parametrize(
    "mart, expected",
    [
        (
            marts.DAILY_CITY_CARD,
            [
                (FRIDAY, "Qom", "Nano", "Success", 2, 25, 12.5, 3),
                (SATURDAY, "Qom", "Nano", "Fail", 1, -5, -5, 0),
            ],
        ),
        (
            marts.HOURLY_VOLUME,
            [
                ("Morning", 9, 3, 20, 6.67, 2, 1, 66.67),
                ("Night", 23, 1, 40, 40, 0, 0, 0),
            ],
        ),
        (
            marts.SUCCESS_FAIL_BY_CITY_CARD,
            [
                ("Qom", "Nano", 3, 2, 1, 0, 66.67, 33.33, 6.67, 20),
                ("Yazd", "Nano", 1, 0, 1, 0, 0, 100, 7, 7),
            ],
        ),
        (
            marts.WEEKEND_VS_WEEKDAY,
            [
                ("Weekday", 2, 25, 12.5, 2, 0, 100, 0),
                ("Weekend", 2, 35, 17.5, 0, 1, 0, 50),
            ],
        ),
        (
            marts.TOP_CITIES,
            [
                ("Qom", 4, 60, 15, 2, 1, 25, 50, 1, 2),
                ("Yazd", 1, 7, 7, 0, 1, 100, 0, 2, 1),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_mart(star, mart, expected):
    assert to_sorted_tuples(mart.build(star)) == expected


@pytest.mark.parametrize(
    "report, expected",
    {
        "discount_lift": [("Books", 25, None, None), ("Toys", 75, 150, -50)],
        "revenue_contribution": [
            (20, 20, "Books", "Card", 500, 4, MEDIUM),
            (30, 50, "Books", "Card", 500, 6, HIGH),
            (60, 25, "Toys", "Cash", 500, 12, MEDIUM),
            (90, 10, "Toys", "Card", 500, 18, LOW),
            (300, 0, "Toys", "Card", 500, 60, NONE),
        ],
        "bucket_revenue": [
            (HIGH, 30, 6, 1),
            (LOW, 90, 18, 1),
            (MEDIUM, 80, 16, 2),
            (NONE, 300, 60, 2),
        ],
        "bucket_list_price": [(HIGH, 60), (LOW, 100), (MEDIUM, 52.5), (NONE, 150)],
        "bucket_category_share": [
            (HIGH, "Books", 1, 100),
            (LOW, "Toys", 1, 100),
            (MEDIUM, "Books", 1, 50),
            (MEDIUM, "Toys", 1, 50),
            (NONE, "Toys", 2, 100),
        ],
    }.items(),
)
def test_discount_report(purchases, report, expected):
    totals_df = discounts.aggregate_sales(purchases, "category", "payment_method")
    assert to_sorted_tuples(discounts.STUDY_REPORTS[report](totals_df)) == expected


def test_lift_interval(purchases):
    """Means of 75 +/- 15 and 150 +/- 50 give a ratio standard error of sqrt(15^2 + 25^2) / 150."""
    books, toys = values(compute_lift_intervals(purchases))
    assert books == ("Books", 2, 0, None, None, None, False)
    assert toys == pytest.approx(("Toys", 2, 2, -50, -88.1, -11.9, True), abs=0.01)


def test_basket_summary(purchases):
    assert to_sorted_tuples(
        summarize_baskets_by_bucket(purchases, shared_accounts=["cem"])
    ) == [
        (False, LOW, 1, 2, 190, 100),
        (False, MEDIUM, 2, 1, 40, 0),
        (False, NONE, 2, 1.5, 195, 45),
        (True, HIGH, 1, 1, 30, 0),
    ]


@pytest.mark.parametrize("other_buyers", [1, 20_000])
def test_shared_account_detection_is_independent_of_buyer_count(spark, other_buyers):
    days = [FRIDAY + timedelta(day) for day in range(30)]
    user_dates = [("guest", day) for day in days * 3] + [
        ("one big basket", FRIDAY)
    ] * 50
    user_dates += [(str(i), FRIDAY) for i in range(other_buyers)]
    rows = [{"user_id": user, "purchase_date": day} for user, day in user_dates]
    actual = values(
        summarize_baskets_by_bucket(frame(spark, rows, PURCHASE_SCHEMA)),
        "shared_account",
        "item_count",
    )
    assert actual == [(False, 50 + other_buyers), (True, 90)]


def test_cohort_retention(purchases):
    march = date(2024, 3, 1)
    assert to_sorted_tuples(compute_cohort_retention(purchases)) == [
        (march, False, 0, 1, 1, 220, 100),
        (march, True, 0, 2, 2, 220, 100),
        (march, True, 2, 2, 1, 60, 50),
    ]


def test_debtor_counts(spark):
    rows = [
        ("Qom", 1, -10),
        ("Qom", 1, 50),
        ("Qom", 1, -5),
        ("Qom", 2, -2),
        ("Qom", 3, 0),
    ]
    silver_df = frame(
        spark, [*rows, (None, 1, 9)], "city string, id bigint, amount decimal(18,2)"
    )
    expected = [("Qom", 3, 2, 66.67, 17, 8.5), (None, 1, 0, 0, 0, None)]
    assert to_sorted_tuples(count_debtors(silver_df, "city")) == expected


def test_fee_candidate_profile(spark):
    rows = [("till", 100, 1, 100), ("till", -1000, 10, 10), ("till", 10_000, 100, 1)]
    schema = "source_system string, amount decimal(18,2), field int, discount int"
    discount, field = to_sorted_tuples(
        profile_fee_candidates(frame(spark, rows, f"{schema}, balance_before int"))
    )
    assert discount == pytest.approx(("till", "discount", 3, 100, 1, -1, False))
    assert field == pytest.approx(("till", "field", 3, 100, 1, 1, True))


def test_unparsable_values_are_grouped_by_pattern(spark):
    rows = [
        make_transaction(amount=text) for text in ("1,200.50", "9,999.00", "", "12")
    ]
    profile_df = profile_unparsable_values(
        make_bronze_tables(spark, *rows, make_transaction(id="n/a", time="3 May"))
    )
    assert values(profile_df.drop("source_system")) == [
        ("amount", "9,999.99", 2, "1,200.50"),
        ("id", "a/a", 1, "n/a"),
        ("time", "9 a", 1, "3 May"),
    ]
