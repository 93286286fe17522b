"""Basket analysis and cohort retention for discounted purchases.

Purchases have no order id, so a basket is defined as one account's purchases on one day.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_sum_or_zero, rounded_ratio, share
from tallyhouse.plans.purchases import read_staging, cast_purchases
from tallyhouse.reports.discounts import BUCKET, discount_bucket

# Shared-account heuristic: a single buyer is unlikely to sustain this daily rate for this long.
_SHARED_ACCOUNT_ITEMS_PER_DAY = 2
_SHARED_ACCOUNT_DAYS = 28


def summarize_baskets_by_bucket(
    purchases_df: DataFrame, shared_accounts: Collection[str] = ()
) -> DataFrame:
    """Average each item's basket size, basket value and rest-of-basket spend by discount bucket.

    Items from a ``shared_account`` are reported separately, as its baskets span multiple buyers.
    An account is shared if it is in ``shared_accounts`` or averages over two items a day for at
    least four weeks, regardless of other accounts. Items without an account or date are excluded.

    Items are pre-aggregated, so even the most active account has only a few rows per calendar day.
    """
    basket_keys = ["user_id", "purchase_date"]
    bucket_totals_df = (
        purchases_df.dropna(subset=basket_keys)
        .groupBy(*basket_keys, discount_bucket())
        .agg(
            F.count("*").alias("items"), money_sum_or_zero("final_price").alias("paid")
        )
    )
    account_window = Window.partitionBy("user_id")
    basket_window = Window.partitionBy(basket_keys)
    item_count = F.sum("items")
    purchase_date = F.col("purchase_date")
    span_days = (
        F.datediff(
            F.max(purchase_date).over(account_window),
            F.min(purchase_date).over(account_window),
        )
        + 1
    )
    is_high_volume = (span_days >= _SHARED_ACCOUNT_DAYS) & (
        item_count.over(account_window) > _SHARED_ACCOUNT_ITEMS_PER_DAY * span_days
    )
    numerators = {
        "avg_basket_items": "items * basket_items",
        "avg_basket_value": "items * basket_paid",
        "avg_other_spend": "items * basket_paid - paid",
    }
    return (
        bucket_totals_df.withColumn(
            "shared_account", is_high_volume | F.col("user_id").isin(*shared_accounts)
        )
        .withColumns(
            {
                "basket_items": item_count.over(basket_window),
                "basket_paid": F.sum("paid").over(basket_window),
            }
        )
        .groupBy("shared_account", BUCKET)
        .agg(
            item_count.alias("item_count"),
            *[
                rounded_ratio(F.sum(F.expr(expr)), item_count).alias(name)
                for name, expr in numerators.items()
            ],
        )
    )


def compute_cohort_retention(purchases_df: DataFrame) -> DataFrame:
    """Compute active buyers, retention and revenue per cohort by months since first purchase.

    Cohorts group buyers by first purchase month and by whether any item on their first day was
    discounted. Purchases are pre-aggregated by buyer and month to limit the rows per buyer.
    """
    is_undiscounted = (F.zeroifnull("discount_in_percent") <= 0).alias("undiscounted")
    buyer_months_df = (
        purchases_df.dropna(subset=["user_id", "purchase_date"])
        .groupBy("user_id", F.trunc("purchase_date", "month").alias("month"))
        .agg(
            F.min(F.struct("purchase_date", is_undiscounted)).alias("opening"),
            F.sum("final_price").alias("paid"),
        )
        .withColumn("first", F.min("opening").over(Window.partitionBy("user_id")))
        .withColumn("cohort_month", F.trunc("first.purchase_date", "month"))
    )
    active_buyers = F.count("*")
    cohort_size = F.max(active_buyers).over(
        Window.partitionBy("cohort_month", "won_by_discount")
    )
    return (
        buyer_months_df.withColumn("won_by_discount", ~F.col("first.undiscounted"))
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "won_by_discount", "months_since")
        .agg(
            cohort_size.alias("cohort_buyers"),
            active_buyers.alias("active_buyers"),
            money_sum_or_zero("paid").alias("revenue"),
            share(active_buyers, cohort_size).alias("retention_pct"),
        )
    )


def discount_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare same-day basket size and spend across discount buckets."""
    return summarize_baskets_by_bucket(cast_purchases(read_staging(spark, data_dir)))


def discount_buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cohort retention and spend for buyers acquired with and without a discount."""
    return compute_cohort_retention(cast_purchases(read_staging(spark, data_dir)))
