"""Amount plausibility reports: data-driven ceilings and sentinel values misclassified as debt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_sum, share
from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.quantiles import estimated_quantiles, exact_quantiles
from tallyhouse.plans.conform import (
    read_conformed,
    read_transactions,
    deduplicate_transactions,
)
from tallyhouse.settings import AMOUNT_CEILING
from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def _absolute_amounts(conformed_df: DataFrame) -> DataFrame:
    return conformed_df.select("source_system", F.abs("amount").alias("size")).dropna()


def compute_percentile_ceilings(
    conformed_df: DataFrame,
    permilles: Sequence[int] = (500, 990, 995, 999),
    fixed_ceiling: int = AMOUNT_CEILING,
) -> DataFrame:
    """Compute exact absolute-amount percentiles per source; count rows above each and ``fixed_ceiling``."""
    amounts_df = materialize(_absolute_amounts(conformed_df))
    above_fixed_df = amounts_df.groupBy("source_system").agg(
        F.count_if(F.col("size") > fixed_ceiling).alias("rows_above_fixed")
    )
    return (
        exact_quantiles(amounts_df, "source_system", "size", permilles)
        .withColumnsRenamed({"row_count": "amount_rows", "size": "ceiling_amount"})
        .join(F.broadcast(above_fixed_df), "source_system")
    )


def _sigma_clip_step(
    log_amounts_df: DataFrame, state_df: DataFrame, num_stddevs: float
) -> DataFrame:
    """Filter to each source's bounds, recompute the mean and variance, and narrow the bounds."""
    x, weight = F.col("x"), F.col("count")
    offset = x - F.col("mean")
    mean_shift = F.sum(offset * weight) / F.sum(weight)
    variance = F.sum(offset * offset * weight) / F.sum(weight) - mean_shift * mean_shift
    mean = F.col("mean") + mean_shift
    has_variance = F.min(x) < F.max(x)
    margin = F.when(
        has_variance, num_stddevs * F.sqrt(F.greatest(variance, F.lit(0.0)))
    )
    has_clipped_rows = F.sum(weight) < F.col("kept_rows")
    return (
        log_amounts_df.join(F.broadcast(state_df), "source_system")
        .filter(x.between(F.col("low"), F.col("high")))
        .groupBy(
            "source_system", "amount_rows", "kept_rows", "rounds", "mean", "low", "high"
        )
        .agg(
            F.struct(
                F.sum(weight).alias("kept_rows"),
                (F.col("rounds") + has_clipped_rows.cast("int")).alias("rounds"),
                mean.alias("mean"),
                F.greatest("low", mean - margin).alias("low"),
                F.least("high", mean + margin).alias("high"),
                F.exp(mean + F.zeroifnull(margin)).alias("ceiling_amount"),
                ((F.min(x) < mean - margin) | (F.max(x) > mean + margin)).alias(
                    "has_outliers"
                ),
            ).alias("next")
        )
        .select("source_system", "amount_rows", "next.*")
    )


def compute_sigma_clipped_ceilings(
    conformed_df: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 20
) -> DataFrame:
    """Compute an outlier-resistant ceiling per source by sigma clipping on the log scale.

    Amounts more than ``num_stddevs`` standard deviations from the mean are discarded iteratively.
    Each pass reads only the distinct absolute amounts and their counts, for all sources at once.
    """
    counts_df = (
        _absolute_amounts(conformed_df)
        .filter("size > 0")
        .groupBy("source_system", "size")
        .count()
    )
    log_amounts_df = materialize(
        counts_df.select("source_system", F.log("size").alias("x"), "count")
    )
    state_df = log_amounts_df.groupBy("source_system").agg(
        F.sum("count").alias("amount_rows"),
        F.sum("count").alias("kept_rows"),
        F.lit(0).alias("rounds"),
        F.avg("x").alias("mean"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
    )
    for _ in range(max_iterations + 1):
        state_df, metrics = materialize_with_metrics(
            _sigma_clip_step(log_amounts_df, state_df, num_stddevs),
            unsettled=F.count_if("has_outliers"),
        )
        if not metrics["unsettled"]:
            break
    return state_df.select(
        "source_system", "amount_rows", "kept_rows", "rounds", "ceiling_amount"
    )


def estimate_city_percentiles(
    silver_df: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate absolute-amount percentiles per city, with a rank error well below 0.1%."""
    cents_df = silver_df.select(
        "city", (F.abs("amount") * 100).cast("bigint").alias("cents")
    )
    return estimated_quantiles(cents_df, "city", "cents", permilles).select(
        "city",
        "permille",
        F.col("row_count").alias("txn_count"),
        (F.col("cents").cast("decimal(18,0)") / 100).cast(MONEY).alias("approx_amount"),
    )


def find_recurring_debts(debts_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent debt amounts with their share of total debt."""
    amount_counts_df = materialize(
        debts_df.groupBy("amount").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            F.count_distinct("source_system").alias("source_count"),
        )
    )
    debt = F.col("amount") * F.col("row_count")
    total_debt = amount_counts_df.agg(money_sum(debt)).scalar()
    return (
        amount_counts_df.withColumn("debt_share_pct", share(debt, total_debt))
        .orderBy(F.desc("row_count"), "amount")
        .limit(top_n)
    )


def amount_ceiling_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's percentile-based candidate ceilings with the fixed ceiling."""
    return compute_percentile_ceilings(read_conformed(spark, data_dir))


def amount_ceiling_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a ceiling per source by iteratively discarding outlier amounts."""
    return compute_sigma_clipped_ceilings(read_conformed(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail absolute amounts per city, as a basis for city-level ceilings."""
    return estimate_city_percentiles(read_transactions(spark, data_dir))


def sentinel_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent negative amounts, likely sentinel values misclassified as debt."""
    return find_recurring_debts(
        deduplicate_transactions(read_conformed(spark, data_dir).filter("is_debt"))
    )
