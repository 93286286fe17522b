"""Business reports on card transactions: amounts, debt and volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    negative_magnitude,
    money_sum,
    money_sum_or_zero,
    rounded_ratio,
    share,
    sum_if,
)
from tallyhouse.operators.columns import first_match
from tallyhouse.plans.conform import (
    KEY_COLUMN,
    LABEL_COLUMNS,
    transaction_key_text,
    read_conformed,
    read_transactions,
    deduplicate_transactions,
)
from tallyhouse.plans.dimensions import DIM_DATE
from tallyhouse.plans.star import Star, read_star
from tallyhouse.settings import FAIL, SUCCESS


def summarize_amount_and_debt(silver_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate count, net amount and debt per group. Average debt includes rows without debt."""
    totals_df = silver_df.groupBy(*group_cols).agg(
        F.count("*").alias("txn_count"),
        money_sum("amount").alias("total_amount"),
        money_sum(negative_magnitude(F.col("amount"))).alias("total_debt"),
    )
    return totals_df.withColumn(
        "avg_debt", rounded_ratio(F.col("total_debt"), F.col("txn_count"), 6)
    )


def count_debtors(silver_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count accounts and debtors per group, treating each ``id`` as an account."""
    debt = money_sum(negative_magnitude(F.col("amount"))).alias("debt")
    account_count = F.count("*")
    debtor_count = F.count_if(F.col("debt") > 0)
    account_debt_df = silver_df.groupBy(*group_cols, "id").agg(debt)
    return account_debt_df.groupBy(*group_cols).agg(
        account_count.alias("account_count"),
        debtor_count.alias("debtor_count"),
        share(debtor_count, account_count).alias("debtor_pct"),
        money_sum("debt").alias("total_debt"),
        rounded_ratio(money_sum("debt"), debtor_count).alias("debt_per_debtor"),
    )


def filter_by_status(
    silver_df: DataFrame, statuses: Sequence[str] = (SUCCESS, FAIL)
) -> DataFrame:
    """Filter transactions by status, defaulting to settled (successful or failed) ones."""
    return silver_df.filter(F.col("status").isin(*statuses))


def get_top_segments(star: Star, top_n: int = 20) -> DataFrame:
    """Return the top (year, month, weekday, card, city, status) segments by transaction count."""
    dim_keys = ["date_sk", "card_id", "location_id", "status_id"]
    segment_cols = [
        "year",
        "month_name",
        "day_name",
        "card_provider",
        "city_name",
        "status_label",
    ]
    daily_df = star.fact.groupBy(dim_keys).agg(
        F.count("*").alias("rows"), money_sum("amount").alias("amount")
    )
    return (
        star.describe(daily_df, *dim_keys)
        .groupBy(segment_cols)
        .agg(
            F.sum("rows").alias("txn_count"), money_sum("amount").alias("total_amount")
        )
        .orderBy(F.desc("txn_count"), *segment_cols)
        .limit(top_n)
    )


def rollup_by_period(star: Star) -> DataFrame:
    """Roll up totals by calendar month, quarter, year and overall, including empty periods."""
    daily_df = star.fact.groupBy("date_sk", "status_id").agg(
        F.count("*").alias("rows"),
        money_sum("amount").alias("amount"),
        money_sum(negative_magnitude(F.col("amount"))).alias("debt"),
        money_sum("discount").alias("discount"),
    )
    grain = first_match(
        {period: F.isnotnull(period) for period in ("month", "quarter", "year")}
    )
    txn_count = F.zeroifnull(F.sum("rows"))
    return (
        star.tables[DIM_DATE]
        .join(star.describe(daily_df, "status_id", how="left"), "date_sk", "left")
        .rollup("year", "quarter", "month")
        .agg(
            txn_count.alias("txn_count"),
            money_sum_or_zero("amount").alias("total_amount"),
            money_sum_or_zero("debt").alias("total_debt"),
            money_sum_or_zero("discount").alias("total_discount"),
            share(sum_if(F.col("status_label") == FAIL, "rows"), txn_count).alias(
                "fail_rate_pct"
            ),
        )
        .select(F.coalesce(grain, F.lit("total")).alias("grain"), "*")
    )


def _totals_by_amount_desc(
    spark: SparkSession, data_dir: str, group_col: str
) -> DataFrame:
    totals_df = summarize_amount_and_debt(read_transactions(spark, data_dir), group_col)
    return totals_df.orderBy(F.desc("total_amount"), group_col)


def city_amount_and_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, net amount, total and average debt per city, largest amount first."""
    return _totals_by_amount_desc(spark, data_dir, "city")


def card_amount_and_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, net amount, total and average debt per card type, largest amount first."""
    return _totals_by_amount_desc(spark, data_dir, "card_type")


def amount_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the net amount per status, largest first."""
    return _totals_by_amount_desc(spark, data_dir, "status").select(
        "status", "total_amount"
    )


def city_status_debt(
    spark: SparkSession, data_dir: str, city: str = "Tehran"
) -> DataFrame:
    """Report count and average debt per status for a city's successful and failed transactions."""
    # Duplicates share their key text but may differ in city, so only the key text can safely be
    # filtered before deduplication.
    candidates_df = read_conformed(spark, data_dir).filter(
        transaction_key_text().contains(city)
    )
    settled_df = filter_by_status(deduplicate_transactions(candidates_df)).filter(
        F.col("city") == city
    )
    return summarize_amount_and_debt(settled_df, "city", "status").drop(
        "total_amount", "total_debt"
    )


def debtors_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of accounts (not transactions) in debt and the amount owed per city."""
    return count_debtors(read_transactions(spark, data_dir), "city")


def status_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful and failed transactions with their debt amounts."""
    return filter_by_status(read_transactions(spark, data_dir)).select(
        KEY_COLUMN,
        "source_system",
        "id",
        *LABEL_COLUMNS,
        "transaction_date",
        "amount",
        negative_magnitude(F.col("amount")).alias("debt"),
    )


def star_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 segments in the star schema by transaction count."""
    return get_top_segments(read_star(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, amounts and failure rate by month, quarter and year, with a grand total."""
    return rollup_by_period(read_star(spark, data_dir))
