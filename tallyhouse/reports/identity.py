"""Transaction identity reports: reused ids, duplicate keys and cross-source duplicates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_sum, sum_if
from tallyhouse.functions.numbers import MONEY_TOTAL
from tallyhouse.functions.text import is_non_empty
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.dedup import find_candidate_duplicates
from tallyhouse.plans.conform import (
    NATURAL_KEY_COLUMNS,
    LABEL_COLUMNS,
    transaction_key_text,
    is_accepted,
    read_conformed,
    read_transactions,
    transaction_key,
)
from tallyhouse.settings import DEFAULTS
from tallyhouse.sources.scratch import materialize

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_BITS = 14

# Tracking this many ids bounds the sketch's count error at 1/4,000 of the total row count.
_MAX_TRACKED_IDS = 10_000
_PARTITIONS_PER_MERGE = 256


def find_duplicate_keys(accepted: DataFrame) -> DataFrame:
    """Find keys shared by multiple accepted rows, with their row, file and variant counts.

    One variant means exact duplicates. More mean a key collision: the rows differ in the account
    columns, which the key excludes, or in which label is null, since the key skips nulls.
    """
    non_key_columns = ["field", "discount", "balance_before"]
    return (
        find_candidate_duplicates(
            accepted.select(*NATURAL_KEY_COLUMNS, *non_key_columns, "_source_file"),
            transaction_key_text(),
        )
        .groupBy(transaction_key(), "source_system")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_source_file").alias("file_count"),
            F.count_distinct(F.struct(*LABEL_COLUMNS, *non_key_columns)).alias(
                "variant_count"
            ),
        )
        .filter("row_count > 1")
    )


def profile_id_usage(silver: DataFrame) -> DataFrame:
    """Compute transaction volume and distinct cities, card types and days per source and id.

    Rows are pre-aggregated by id and city, card type or day to mitigate skew from hot ids.
    """
    account_key = ["source_system", "id"]
    attributes = ["city", "card_type", "transaction_date"]
    grouping_sets = [[*account_key, attribute] for attribute in attributes]
    partial_totals = silver.groupingSets(grouping_sets, *account_key, *attributes).agg(
        (F.grouping("city") == 0).alias("by_city"),
        F.count("*").alias("rows"),
        money_sum("amount").alias("amount"),
    )
    is_city_grain = F.col("by_city")
    has_city = is_non_empty(F.col("city"))
    return partial_totals.groupBy(account_key).agg(
        sum_if(is_city_grain, "rows").alias("txn_count"),
        money_sum(F.when(is_city_grain, F.col("amount"))).alias("total_amount"),
        F.count_if(has_city).alias("city_count"),
        F.count_if(is_non_empty(F.col("card_type"))).alias("card_count"),
        F.min(F.when(has_city, F.struct(-F.col("rows"), "city")))["city"].alias(
            "top_city"
        ),
        F.count("transaction_date").alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def collect_sources(source_names: Sequence[str]) -> Column:
    """Aggregate a group's sources into a sorted array. Supports codegen, unlike ``collect_set``."""
    source = F.col("source_system")
    present_sources = [
        F.when(F.bool_or(source == name), name) for name in sorted(source_names)
    ]
    return F.array_compact(F.array(present_sources))


def find_cross_source_duplicates(
    silver: DataFrame, source_names: Sequence[str]
) -> DataFrame:
    """Find dated transactions that match across sources to the minute, as some omit seconds."""
    row_count = F.count("*")
    return (
        silver.dropna(subset="transaction_date")
        .groupBy("id", *LABEL_COLUMNS, "transaction_date", "hour", "minute", "amount")
        .agg(
            collect_sources(source_names).alias("sources"),
            row_count.alias("row_count"),
            (F.col("amount") * (row_count - 1))
            .cast(MONEY_TOTAL)
            .alias("excess_amount"),
        )
        .filter("row_count > 1 AND size(sources) > 1")
        .withColumn("sources", F.array_join("sources", ","))
    )


def estimate_key_collisions(silver: DataFrame) -> DataFrame:
    """Estimate how many distinct transactions were wrongly deduplicated, per source.

    Near-duplicate pairs match on the whole key except the time of day, and are counted without
    generating the pairs. Pairs that also matched on time are no longer observable, so their number
    is inferred from the probability that any two transactions share a time of day.
    """
    match_columns = [
        "source_system",
        "id",
        *LABEL_COLUMNS,
        "transaction_date",
        "amount",
    ]
    time_columns = ["source_system", "hour", "minute", "second"]
    group_counts = (
        silver.dropna(subset="transaction_date")
        .groupingSets([match_columns, time_columns], *match_columns, *time_columns[1:])
        .agg((F.grouping("hour") == 0).alias("by_time"), F.count("*").alias("rows"))
    )

    def count_pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    is_time_grain = F.col("by_time")
    same_time_prob = F.col("same_time_chance")
    txn_count = sum_if(is_time_grain, "rows")
    pairs_per_group = count_pairs(F.col("rows"))
    expected_collisions = F.try_divide(
        F.col("lookalike_pairs") * same_time_prob, 1 - same_time_prob
    )
    return (
        group_counts.groupBy("source_system")
        .agg(
            txn_count.alias("txn_count"),
            sum_if(~is_time_grain, pairs_per_group).alias("lookalike_pairs"),
            F.try_divide(
                sum_if(is_time_grain, pairs_per_group), count_pairs(txn_count)
            ).alias("same_time_chance"),
        )
        .withColumn("expected_false_copies", expected_collisions)
    )


def estimate_cardinality(accepted: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and keys by source and load month, by source and overall.

    Each row is sketched once; the 'all' rows are unions of the monthly HyperLogLog sketches.
    """
    monthly_sketches = accepted.groupBy(
        "source_system", F.trunc(utc_date(F.col("ingested_at")), "month").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("id", _HLL_BITS).alias("ids"),
        F.hll_sketch_agg(F.xxhash64(transaction_key_text()), _HLL_BITS).alias("keys"),
    )
    agg_exprs = [
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
    ]
    group_columns = ["source_system", "load_month"]
    monthly_sketches = materialize(monthly_sketches).withColumn(
        "load_month", F.date_format("month", "yyyy-MM")
    )
    per_source = monthly_sketches.groupingSets(
        [group_columns, group_columns[:1]], *group_columns
    ).agg(*agg_exprs)
    return union_all([per_source, monthly_sketches.agg(*agg_exprs)]).fillna(
        "all", group_columns
    )


def estimate_frequent_ids(accepted: DataFrame, min_share: float = 0.00375) -> DataFrame:
    """Find the ids whose estimated share of rows is at least ``min_share``, in a single pass.

    The default is halfway between 0.25% and 0.5%, with a margin well above the sketch's error.
    """
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        accepted.withColumn(
            "batch", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
        )
        .groupBy("batch")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_IDS}) AS sketch"),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that empty input returns no rows; a global aggregate would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(f"inline({top_k_expr}) AS (id, approx_rows)", "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that would fail a strict load, distinguishing exact duplicates from collisions."""
    return find_duplicate_keys(read_conformed(spark, data_dir).filter(is_accepted()))


def id_reuse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source id reuse, which shows that an id identifies an account, not a transaction."""
    return profile_id_usage(read_transactions(spark, data_dir))


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates across sources, which the key misses because it includes the source."""
    return find_cross_source_duplicates(
        read_transactions(spark, data_dir), DEFAULTS.source_names
    )


def key_collision_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often distinct transactions are merged because their content keys collide."""
    return estimate_key_collisions(read_transactions(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids and keys cheaply enough to detect reused ids on every run."""
    return estimate_cardinality(read_conformed(spark, data_dir).filter(is_accepted()))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequent ids across sources: every id with at least 0.5% of rows, none under 0.25%."""
    return estimate_frequent_ids(read_conformed(spark, data_dir).filter(is_accepted()))
