"""Tests that the models and estimators recover known effects from synthetic data."""

import math
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import demand, entry_errors, failure_risk
from tallyhouse.models.failure_rates import estimate_smoothed_rates
from tallyhouse.reports.confounders import run_balance_tests
from tallyhouse.reports.identity import estimate_key_collisions
from tallyhouse.sources.scratch import materialize
from tests.support import frame, values

SILVER_SCHEMA = (
    "transaction_key string, id bigint, status string, card_type string, city string, "
    "transaction_date date, hour int, amount decimal(18,2)"
)
PURCHASE_SCHEMA = "product_id string, discount_in_percent int, purchase_date date"


def test_failure_risk_beats_card_baseline_in_backtest(spark, warehouse):
    rng = random.Random(1)

    def make_row(index, day, cities):
        city, hour = rng.choice(cities), rng.randrange(24)
        log_odds = -2 + 1.5 * (hour < 6) + 1.5 * (city == "Qom")
        status = "Fail" if rng.random() < 1 / (1 + math.exp(-log_odds)) else "Success"
        return (
            str(index),
            7,
            status,
            rng.choice(["Nano", None]),
            city,
            day,
            hour,
            Decimal(9),
        )

    train_cities = ["Qom", "Karaj", None]
    rows = [make_row(i, date(2025, 6, 30), train_cities) for i in range(3000)]
    rows += [
        make_row(i, date(2025, 7, 1), [*train_cities, "Unseen"])
        for i in range(3000, 5000)
    ]
    scored_df = failure_risk.backtest(
        warehouse, frame(spark, rows, SILVER_SCHEMA), date(2025, 7, 1)
    )

    scores = values(scored_df, "transaction_key", "failed", "fail_probability")
    assert [row[:2] for row in scores] == [
        (row[0], row[2] == "Fail") for row in rows[3000:]
    ]
    assert all(0 < probability < 1 for _, _, probability in scores)
    log_loss = -np.mean([math.log(p if failed else 1 - p) for _, failed, p in scores])
    report = warehouse.read(failure_risk.EVALUATION_TABLE).first()
    assert report.model_log_loss == pytest.approx(log_loss)
    assert log_loss < 0.93 * report.baseline_log_loss


def test_failure_risk_without_any_failure_is_low_but_not_zero(spark, warehouse):
    rows = [
        (str(n), 7, "Success", None, None, date(2025, 1, 1), None, 1) for n in range(98)
    ]
    outcomes_df = frame(spark, rows, SILVER_SCHEMA).withColumn("failed", F.lit(False))
    failure_risk.train(warehouse, outcomes_df)
    scores = values(failure_risk.score(warehouse, outcomes_df), "fail_probability")
    assert scores == pytest.approx([0.01] * 98, abs=1e-4)


def test_rare_high_risk_city_scores_above_average_at_high_cardinality(
    spark, warehouse, as_if_large
):
    outcomes_df = spark.range(6000 * 20 + 8).selectExpr(
        "'Nano' AS card_type",
        "if(id < 120000, concat('town ', id div 20), 'Risky') AS city",
        "9 AS hour",
        "5.0 AS amount",
        "id % 10 = 0 OR id >= 120000 AS failed",
    )
    failure_risk.train(warehouse, outcomes_df)
    scored_df = failure_risk.score(
        warehouse, outcomes_df.filter("city IN ('Risky', 'town 5999')")
    )
    (_, risky_score), (_, typical_score) = values(
        scored_df.select("city", "fail_probability").distinct()
    )
    assert typical_score == pytest.approx(0.1, abs=0.001) and risky_score > 0.2


def test_distinguishes_decimal_point_errors_from_high_spend_accounts(spark, warehouse):
    rng = random.Random(2)

    def make_payments_df(num_rows):
        rows = []
        for i in range(num_rows):
            account_id = rng.randrange(40)
            error_factor = 100 if i % 25 == 0 else 1
            amount = 10 ** rng.gauss(3 + account_id / 25, 0.15) * error_factor
            label = "slipped" if error_factor > 1 else "genuine"
            rows.append(
                (
                    label,
                    account_id,
                    None,
                    "Nano",
                    None,
                    None,
                    None,
                    Decimal(f"{amount:.2f}"),
                )
            )
        return materialize(frame(spark, rows, SILVER_SCHEMA))

    entry_errors.train(warehouse, make_payments_df(4000))
    holdout_df = entry_errors.score(warehouse, make_payments_df(1000))
    summary_df = holdout_df.groupBy("transaction_key").agg(
        F.expr("avg(int(error_probability > 0.5)) AS suspected"),
        F.expr("double(median(amount / likely_amount)) AS undone"),
    )
    genuine_stats, error_stats = values(summary_df)
    assert genuine_stats[1] < 0.01 and genuine_stats[2] is None
    assert error_stats[1] > 0.95 and error_stats[2] == pytest.approx(100, 1e-3)


@pytest.mark.parametrize(
    "effect, finding", [(1.0, "no clear effect"), (1.5, "raises sales")]
)
def test_offer_effect_estimate_controls_for_selection_bias(spark, effect, finding):
    rng, rows = np.random.default_rng(3), []
    for product_id in range(400):
        is_high_demand = product_id % 2
        for month in range(1, 13):
            has_offer = rng.random() < (0.7 if is_high_demand else 0.2)
            rate = (
                (6 if is_high_demand else 1.5)
                * (effect if has_offer else 1)
                * (2 if month > 10 else 1)
            )
            rows += [
                (str(product_id), 20 * has_offer, date(2024, month, 1))
            ] * rng.poisson(rate)
    (estimate,) = demand.estimate_offer_effects(
        frame(spark, rows, PURCHASE_SCHEMA)
    ).collect()
    assert estimate.causal_low < effect < estimate.causal_high
    assert estimate.finding == finding and estimate.selection_ratio > 1.3


def test_balance_tests_match_reference_formulas_and_detect_confounder(spark):
    rng, rows = random.Random(4), []
    for _ in range(2000):
        discount = rng.choice([0, 5, 20, None])
        category = rng.choice(["Toys"] * (4 if discount == 20 else 1) + ["Books", None])
        rows.append((discount, category, rng.choice("AB"), Decimal(rng.randrange(500))))
    schema = "discount_in_percent int, category string, payment_method string, price decimal(18,2)"
    tests = {
        row.factor: row
        for row in run_balance_tests(frame(spark, rows, schema)).collect()
    }

    buckets = [
        [row for row in rows if row[0] == discount] for discount in (0, 5, 20, None)
    ]
    observed = np.array(
        [[sum(r[1] == c for r in b) for c in ("Toys", "Books", None)] for b in buckets]
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(rows)
    assert tests["category"].statistic == pytest.approx(
        ((observed - expected) ** 2 / expected).sum()
    )
    assert tests["category"].degrees_of_freedom == 6
    prices = [np.array([float(row[3]) for row in bucket]) for bucket in buckets]
    unexplained_ratio = sum(p.var() * len(p) for p in prices) / (
        np.concatenate(prices).var() * len(rows)
    )
    assert tests["price"].effect_size == pytest.approx(math.sqrt(1 - unexplained_ratio))
    verdicts = {factor: row.verdict for factor, row in tests.items()}
    assert verdicts == {
        "category": "confounder",
        "payment_method": "balanced",
        "price": "balanced",
    }


def test_collision_estimate_approximates_false_duplicate_count(spark):
    rng = random.Random(5)
    payments = [
        (account_id, rng.randrange(60)) for account_id in range(3000) for _ in range(3)
    ]
    deduplicated_df = frame(spark, set(payments), "id bigint, minute int").selectExpr(
        "*",
        "'till' AS source_system",
        "stack(1, 'Fail', 'Nano', 'Qom', DATE '2024-01-01', 9, 0, 2.5) "
        "AS (status, card_type, city, transaction_date, hour, second, amount)",
    )
    (estimate,) = values(
        estimate_key_collisions(deduplicated_df), "expected_false_copies"
    )
    assert estimate == pytest.approx(len(payments) - len(set(payments)), 0.2)


def test_smoothed_rates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(7)
    true_rates = {f"town {i}": rng.uniform(0.1, 0.3) for i in range(200)}
    sample_sizes = {city: rng.choice([1, 3, 10, 200]) for city in true_rates} | {
        "Qom": 1000
    }
    true_rates["Qom"] = 0.35
    rows = [
        (city, "Fail" if rng.random() < true_rates[city] else "Success")
        for city, size in sample_sizes.items()
        for _ in range(size)
    ]
    estimates = estimate_smoothed_rates(
        frame(spark, rows, "city string, status string"), "city"
    ).collect()
    raw_error, smoothed_error = (
        sum((row[rate_column] - true_rates[row.city]) ** 2 for row in estimates)
        for rate_column in ("raw_rate", "likely_rate")
    )
    assert smoothed_error < raw_error / 5
    assert [row.finding for row in estimates if row.city == "Qom"] == ["high"]
    assert {row.finding for row in estimates if row.txn_count == 1} == {"usual"}
