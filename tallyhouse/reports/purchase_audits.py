"""Audits of the staged shop purchases."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_sum, money_sum_or_zero, sum_if
from tallyhouse.functions.numbers import MONEY
from tallyhouse.functions.times import matches_format
from tallyhouse.operators.columns import first_match, unpivot, with_columns_no_pushdown
from tallyhouse.plans.purchases import DAY_FIRST, read_staging, parse_staged_date

_CENT = Decimal("0.01")


def compare_day_month_swap_revenue(staging_df: DataFrame) -> DataFrame:
    """Compare actual monthly revenue with revenue when day and month are swapped.

    Purchases are pre-aggregated by date string, so parsing runs per distinct string, not per row.
    """
    day, month = F.day("date"), F.month("date")
    is_ambiguous = F.col("ambiguous")
    daily_df = with_columns_no_pushdown(
        staging_df.groupBy("purchase_date").agg(
            F.count("*").alias("items"), money_sum("final_price").alias("paid")
        ),
        date=parse_staged_date(),
    ).dropna(subset="date")
    daily_df = daily_df.withColumn(
        "ambiguous",
        matches_format(F.col("purchase_date"), DAY_FIRST)
        & (day <= 12)
        & (day != month),
    )
    month_starts = {
        "true": F.trunc("date", "month"),
        "misread": F.make_date(
            F.year("date"), F.when(is_ambiguous, day).otherwise(month), F.lit(1)
        ),
    }
    is_actual = F.col("reading") == "true"
    return (
        unpivot(
            daily_df,
            month_starts,
            ("reading", "month_start"),
            "ambiguous",
            "items",
            "paid",
        )
        .groupBy("month_start")
        .agg(
            sum_if(is_actual, "items").alias("item_count"),
            sum_if(is_actual & is_ambiguous, "items").alias("ambiguous_items"),
            money_sum_or_zero(F.when(is_actual, F.col("paid"))).alias("revenue"),
            money_sum_or_zero(F.when(~is_actual, F.col("paid"))).alias(
                "misread_revenue"
            ),
        )
    )


def find_price_discrepancies(purchases_df: DataFrame) -> DataFrame:
    """Find purchases that are over a cent off the discounted list price or cannot be validated."""
    discount_pct = F.zeroifnull("discount_in_percent")
    is_valid_discount = discount_pct.between(0, 100)
    expected_price = F.when(
        is_valid_discount, F.round(F.col("price") * (100 - discount_pct) * _CENT, 2)
    ).cast(MONEY)
    failure_conditions = {
        "missing_price": F.isnull("price") | F.isnull("final_price"),
        "discount_out_of_range": ~is_valid_discount,
        "price_mismatch": F.abs("difference") > _CENT,
    }
    return (
        purchases_df.select(
            "user_id", "product_id", "price", "discount_in_percent", "final_price"
        )
        .withColumn("expected_price", expected_price)
        .withColumn("difference", F.col("final_price") - F.col("expected_price"))
        .withColumn("problem", first_match(failure_conditions))
        .dropna(subset="problem")
    )


def date_misparse_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how monthly revenue would shift if day-first dates were parsed as month-first."""
    return compare_day_month_swap_revenue(read_staging(spark, data_dir))


def final_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases whose final price is inconsistent with the list price and discount."""
    return find_price_discrepancies(read_staging(spark, data_dir))
