"""Tests for column expressions on edge-case values. All corrupted text is synthetic."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.measures import rounded_ratio
from tallyhouse.functions.numbers import parse_flag, parse_integer, parse_money
from tallyhouse.functions.text import (
    normalize_label,
    replace_substrings,
    replace_values,
)
from tallyhouse.functions.times import parse_date, parse_time, utc_date
from tallyhouse.settings import CLOCK_FIRST, SYNONYMS
from tests.support import frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts an expression's output per input, with ANSI mode on and off."""

    def check_cases(expression, cases: dict, data_type: str = "string"):
        input_df = frame(spark, [(value,) for value in cases], f"value {data_type}")
        actual = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert dict(zip(cases, actual)) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield check_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_money_rounds_half_away_from_zero(check):
    valid_cases = {
        "12.505": "12.51",
        "-.005": "-0.01",
        "\t1e3 ": "1000",
        "1e-99999999": "0",
    }
    invalid_inputs = [None, "", "nan", "1,000", "1.5f", "0x10", "1" * 17, "1e99999999"]
    cases = {text: Decimal(amount) for text, amount in valid_cases.items()}
    check(parse_money, cases | dict.fromkeys(invalid_inputs))


def test_parse_integer_rejects_decimals_and_int64_overflow(check):
    check(
        parse_integer, {" +007\t": 7, "-7": -7, "7.0": None, str(2**63): None, "": None}
    )


def test_parse_flag_is_case_insensitive(check):
    check(
        parse_flag,
        {" YES ": True, "t": True, "0": False, "No": False, "2": None, None: None},
    )


def test_parse_time_requires_exact_format_and_applies_no_timezone_shift(check):
    invalid_inputs = [
        "2:30 2024-03-10",
        "24:00 2024-03-10",
        "02:30 2025-02-29",
        "02:30 2024-03-10\n",
    ]
    cases = {"02:30 2024-03-10": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid_inputs
    )
    check(lambda text: parse_time(text, CLOCK_FIRST), cases)


def test_parse_date_returns_null_for_invalid_dates(check):
    cases = {"03.04.2024": date(2024, 4, 3), "31.04.2024": None, "03-04-2024": None}
    check(lambda text: parse_date(text, "dd.MM.yyyy"), cases)


def test_parse_time_rejects_pattern_without_full_date(spark):
    with pytest.raises(ValueError):
        parse_time(F.col("time"), "HH:mm")


def test_utc_date_extracts_date_in_utc(check):
    timestamps = [
        datetime(2025, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    check(
        utc_date, {timestamp: timestamp.date() for timestamp in timestamps}, "timestamp"
    )


def test_normalize_label_maps_or_title_cases_and_is_idempotent(check):
    cases = {
        " THR ": "Tehran",
        "aB-cD eF": "Ab-cd Ef",
        "\tthr": "\tthr",
        "МОСКВА": "Москва",
    }
    cases |= {" ": "", "nan": "Nan", "x": "X", "9TH": "9th", None: None}
    idempotence_cases = {label: label for label in cases.values()}
    check(
        lambda text: normalize_label(text, SYNONYMS["city"]), cases | idempotence_cases
    )


def test_replaces_values_and_substrings(check):
    replacements = {"a": "b", "bb": "c"}
    check(
        lambda text: replace_values(text, replacements),
        {"a": "b", "ab": "ab", None: None},
    )
    check(
        lambda text: replace_substrings(text, replacements),
        {"a": "b", "ab": "c", "A": "A"},
    )


@pytest.mark.parametrize("places", [2, 6])
def test_rounded_ratio_avoids_double_rounding_near_midpoints(spark, places):
    rng = random.Random(places)
    scale_factor = 10**places
    pairs = [(1, 8), (-1, 8), (0, 3), (5, 0)]
    for _ in range(100):
        denominator = 2 * scale_factor * rng.randrange(1, 10**6)
        midpoint = (
            (2 * rng.randrange(-scale_factor, scale_factor) + 1)
            * denominator
            // (2 * scale_factor)
        )
        pairs.append((midpoint + rng.choice([-1, 0, 1]), denominator))

    def reference_ratio(numerator, denominator):
        magnitude = math.floor(
            abs(Fraction(numerator * scale_factor, denominator)) + Fraction(1, 2)
        )
        return Decimal(magnitude if numerator > 0 else -magnitude).scaleb(-places)

    ratios_df = frame(spark, pairs, "part bigint, whole bigint").select(
        rounded_ratio(F.col("part"), F.col("whole"), places)
    )
    expected = [
        reference_ratio(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]
    assert [row[0] for row in ratios_df.collect()] == expected
