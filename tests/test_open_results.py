"""Tests for jobs with no exact SQL equivalent, using brute-force references or error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.operators.quantiles import estimated_quantiles
from tallyhouse.reports.amounts import compute_sigma_clipped_ceilings
from tallyhouse.reports.identity import estimate_frequent_ids
from tests.support import assert_same_rows, frame, run_sql_file, values


@pytest.fixture(scope="module")
def judged(data_dirs):
    return run_sql_file(data_dirs["odd"], "flag_rejects")


def test_preview_returns_eight_bronze_rows_per_source(results, data_dirs):
    preview_rows = results.rows("bronze_preview")
    assert (
        list(Counter(row["source_system"] for row in preview_rows).values()) == [8] * 4
    )
    bronze_rows = run_sql_file(data_dirs["odd"], "bronze_rows")
    bronze_rows = Counter(
        tuple(row[column] for column in preview_rows[0]) for row in bronze_rows
    )
    assert Counter(tuple(row.values()) for row in preview_rows) <= bronze_rows


def test_streaming_load_assigns_contiguous_keys_and_matches_full_load_totals(
    results, data_dirs
):
    members = results.rows("stream_star_load")
    members_without_ids = [
        {name: row[name] for name in row if name != "member_id"} for row in members
    ]
    assert_same_rows(
        members_without_ids, run_sql_file(data_dirs["odd"], "streamed_member_totals")
    )

    def count_keys(rows):
        return Counter(
            (
                row["dimension"],
                row["member_id"],
                None if row["is_new"] else row["label"],
            )
            for row in rows
        )

    assert count_keys(members) == count_keys(
        run_sql_file(data_dirs["odd"], "dim_upsert")
    )


def test_only_loads_with_fee_mapping_pass_completeness_check(results, data_dirs):
    rows = results.rows("population_gated_load")
    loads = {(row["load_no"], row["source_system"]): row for row in rows}
    assert len(loads) == len(rows) == 16
    for (load_no, source), row in loads.items():
        assert row["published"] == (load_no % 2 == 0)
        assert row["empty_columns"] == (
            "fees" if load_no % 2 and source == "trx_extra_10k" else ""
        )

    silver = run_sql_file(data_dirs["odd"], "silver_with_field")
    for source, count in Counter(row["source_system"] for row in silver).items():
        first, second, third, fourth = (
            loads[load_no, source] for load_no in (1, 2, 3, 4)
        )
        fees = sum(
            row["field"] or 0 for row in silver if row["source_system"] == source
        )
        assert (first["offered_rows"], first["fact_rows"], first["total_fees"]) == (
            count,
            0,
            0,
        )
        assert {(row["fact_rows"], row["total_fees"]) for row in (second, third)} == {
            (count, fees)
        }
        assert (
            third["offered_rows"]
            == fourth["offered_rows"]
            >= fourth["fact_rows"] - count
            > 0
        )


def test_distinct_counts_are_within_five_percent(results, data_dirs):
    def index_by_group(rows):
        return {(row["source_system"], row["load_month"]): row for row in rows}

    estimates = index_by_group(results.rows("approx_key_cardinality"))
    exact = index_by_group(run_sql_file(data_dirs["odd"], "exact_key_cardinality"))
    assert estimates.keys() == exact.keys()
    for group, expected in exact.items():
        assert estimates[group]["row_count"] == expected["row_count"]
        for metric in ("ids", "keys"):
            assert estimates[group][f"approx_{metric}"] == pytest.approx(
                expected[metric], 0.05, 2
            )


def test_frequent_ids_are_reported_and_rare_ones_are_not(results, judged):
    counts = Counter(row["id"] for row in judged if row["reject_reason"] is None)
    total = counts.total()
    estimates = {row["id"]: row for row in results.rows("approx_frequent_ids")}
    assert {
        account_id for account_id, count in counts.items() if count >= total / 200
    } <= estimates.keys()
    for account_id, row in estimates.items():
        assert counts[account_id] >= total / 400 and row["total_rows"] == total
        assert abs(row["approx_rows"] - counts[account_id]) <= total / 1000


def test_frequent_ids_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 120 = 1 THEN -2 WHEN id % 450 = 2 THEN -3 "
        "ELSE id END AS id"
    )
    estimates = dict(values(estimate_frequent_ids(df), "id", "approx_rows"))
    assert estimates == {
        -1: pytest.approx(66_667, abs=200),
        -2: pytest.approx(1667, abs=200),
    }


def test_city_percentiles_are_within_rank_tolerance(results, data_dirs):
    amounts_by_city = defaultdict(list)
    for row in run_sql_file(data_dirs["odd"], "silver_transactions"):
        amounts_by_city[row["city"]].append(abs(row["amount"]))
    estimates = results.rows("approx_amount_percentiles")
    assert len(estimates) == 4 * len(amounts_by_city)
    for row in estimates:
        sorted_amounts = sorted(amounts_by_city[row["city"]])
        rank = math.ceil(len(sorted_amounts) * row["permille"] / 1000)
        tolerance = len(sorted_amounts) // 1000 + 1
        assert row["txn_count"] == len(sorted_amounts)
        assert (
            row["approx_amount"]
            in sorted_amounts[max(rank - tolerance, 1) - 1 : rank + tolerance]
        )


def test_percentiles_stay_accurate_when_group_far_exceeds_sketch_size(spark):
    count = 500_009
    permuted_df = spark.range(0, count, 1, 4).selectExpr(
        "1 AS one", f"id * 7919 % {count} AS value"
    )
    quantiles_df = estimated_quantiles(permuted_df, "one", "value", [500, 999])
    for permille, value in values(quantiles_df, "permille", "value"):
        assert value == pytest.approx(count * permille / 1000, abs=count / 1000)


def expected_sigma_clip(amounts, max_iterations=20):
    log_amounts = np.log([float(abs(amount)) for amount in amounts if amount])
    iterations = 0
    count = len(log_amounts)
    while iterations < max_iterations and np.ptp(log_amounts) > 0:
        inlier_mask = np.abs(log_amounts - log_amounts.mean()) <= 3 * log_amounts.std()
        if inlier_mask.all():
            break
        log_amounts = log_amounts[inlier_mask]
        iterations = iterations + 1
    return (
        count,
        len(log_amounts),
        iterations,
        pytest.approx(math.exp(log_amounts.mean() + 3 * log_amounts.std())),
    )


def test_sigma_clipped_ceilings_match_reference_implementation(results, judged):
    for source, *actual in (
        row.values() for row in results.rows("amount_ceiling_clipped")
    ):
        assert tuple(actual) == expected_sigma_clip(
            r["amount"] for r in judged if r["source_system"] == source
        )


def test_sigma_clipping_stops_at_max_iterations_or_zero_variance(spark):
    amounts_by_source = {
        "equal": [5] * 40 + [10**9],
        "tail": [10, 11] * 50 + [15, 100, 10**6, 10**15],
    }
    rows = [
        (source, amount)
        for source, amounts in amounts_by_source.items()
        for amount in amounts
    ]
    ceilings_df = compute_sigma_clipped_ceilings(
        frame(spark, rows, "source_system string, amount decimal(18,2)"), 3, 2
    )
    assert values(ceilings_df) == [
        (source, *expected_sigma_clip(amounts, 2))
        for source, amounts in amounts_by_source.items()
    ]
