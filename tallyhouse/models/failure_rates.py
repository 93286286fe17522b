"""Detect cities with outlying failure rates using empirical Bayes shrinkage for small samples.

Raw rate rankings are dominated by misspelt cities with a single failed transaction. Each rate is
therefore shrunk towards the overall rate, more strongly for smaller samples. The between-group
variance is estimated from the data with the DerSimonian-Laird (1986) moment estimator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import Z_95
from tallyhouse.operators.columns import first_match
from tallyhouse.plans.conform import read_transactions
from tallyhouse.settings import FAIL, SUCCESS
from tallyhouse.sources.scratch import materialize_with_metrics


def estimate_smoothed_rates(silver_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return raw and smoothed failure rates with a 95% interval per group of settled transactions.

    ``finding`` is 'high' or 'low' if the interval excludes the overall rate, otherwise 'usual'.
    """
    counts_df, metrics = materialize_with_metrics(
        silver_df.filter(F.col("status").isin(SUCCESS, FAIL))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(F.col("status") == FAIL).alias("fail_count"),
        ),
        groups=F.count("*"),
        rate=F.expr("zeroifnull(sum(fail_count) / sum(txn_count))"),
        scatter=F.expr(
            "sum(pow(fail_count, 2) / txn_count) - pow(sum(fail_count), 2) / sum(txn_count)"
        ),
        evidence=F.expr("sum(txn_count) - sum(pow(txn_count, 2)) / sum(txn_count)"),
    )
    overall_rate = metrics["rate"]
    txn_count = F.col("txn_count")
    within_var = overall_rate * (1 - overall_rate)
    between_var = 0.0
    if metrics["groups"] > 1:
        between_var = (
            max(metrics["scatter"] - (metrics["groups"] - 1) * within_var, 0.0)
            / metrics["evidence"]
        )
    weight = F.zeroifnull(
        F.try_divide(between_var * txn_count, between_var * txn_count + within_var)
    )
    raw_rate = F.col("fail_count") / txn_count
    smoothed_rate = overall_rate + weight * (raw_rate - overall_rate)
    margin = Z_95 * F.sqrt(weight * within_var / txn_count)
    finding = first_match(
        {
            "high": smoothed_rate - margin > overall_rate,
            "low": smoothed_rate + margin < overall_rate,
        }
    )
    return counts_df.select(
        "*",
        raw_rate.alias("raw_rate"),
        smoothed_rate.alias("likely_rate"),
        F.greatest(smoothed_rate - margin, F.lit(0.0)).alias("rate_low"),
        F.least(smoothed_rate + margin, F.lit(1.0)).alias("rate_high"),
        F.coalesce(finding, F.lit("usual")).alias("finding"),
    )


def city_failure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cities with significantly high or low failure rates, accounting for sample size."""
    return estimate_smoothed_rates(read_transactions(spark, data_dir), "city")
