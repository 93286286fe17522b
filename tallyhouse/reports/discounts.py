"""Discount effectiveness reports: revenue and prices of shop purchases by discount.

Each row is one purchased item, so "AOV" here is the mean item price. The reports take the output of
:func:`aggregate_sales` at their own grain or any finer one, so a study scans the purchases once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    percent,
    rounded_ratio,
    share,
    sum_if,
)
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.plans.purchases import read_staging, reload_purchases, cast_purchases
from tallyhouse.session import run_for_each
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse

BUCKET = "discount_ranges"
DISCOUNT = "discount_in_percent"
NO_DISCOUNT = "No discount"
LOW_DISCOUNT = "Low discount"
MEDIUM_DISCOUNT = "Medium discount"
HIGH_DISCOUNT = "High discount"

_VELOCITY_TIERS = 4


def discount_bucket() -> Column:
    """Bucket the discount as none, low (up to 10%), medium (up to 25%) or high (including null)."""
    discount = F.col(DISCOUNT)
    return (
        F.when(discount == 0, NO_DISCOUNT)
        .when(discount <= 10, LOW_DISCOUNT)
        .when(discount <= 25, MEDIUM_DISCOUNT)
        .otherwise(HIGH_DISCOUNT)
        .alias(BUCKET)
    )


def legacy_discount_bucket() -> Column:
    """Reproduce the original buckets: only exactly 25% is medium, and the high label is misspelt."""
    discount = F.col(DISCOUNT)
    return (
        F.when(discount <= 10, discount_bucket())
        .when(discount == 25, MEDIUM_DISCOUNT)
        .otherwise("High discountee")
        .alias(BUCKET)
    )


def discount_conditions() -> dict[str, Column]:
    """Return predicates for discounted (``off``) and full-price (``full``) items.

    A surcharge (negative discount) matches neither.
    """
    return {"off": F.col(DISCOUNT) > 0, "full": F.zeroifnull(DISCOUNT) == 0}


def aggregate_sales(purchases: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate ``items`` and the sums and counts of paid and list prices by discount and group."""
    return purchases.groupBy(DISCOUNT, *group_columns).agg(
        F.count("*").alias("items"),
        money_sum("final_price").alias("paid"),
        F.count("final_price").alias("paid_items"),
        money_sum("price").alias("listed"),
        F.count("price").alias("listed_items"),
    )


def _discounted_and_full_price_totals(totals: DataFrame) -> DataFrame:
    """Aggregate totals per category for each predicate in :func:`discount_conditions`."""
    agg_exprs = []
    for prefix, condition in discount_conditions().items():
        agg_exprs += [
            sum_if(condition, "paid_items").alias(f"{prefix}_items"),
            money_sum(F.when(condition, F.col("paid"))).alias(f"{prefix}_paid"),
            money_sum(F.when(condition, F.col("listed"))).alias(f"{prefix}_listed"),
        ]
    return totals.groupBy("category").agg(*agg_exprs)


def _scaled_mean_difference(measure: str) -> Column:
    """Return the discounted mean minus the full-price mean, scaled by both counts to stay exact."""
    return F.expr(f"off_{measure} * full_items - full_{measure} * off_items")


def _lift_percent(scaled_diff: Column) -> Column:
    return percent(scaled_diff, F.expr("full_paid * off_items"))


def lift_by_category(totals: DataFrame) -> DataFrame:
    """Compute each category's mean price paid with and without a discount, and the percent lift."""
    return _discounted_and_full_price_totals(totals).select(
        "category",
        rounded_ratio(F.col("off_paid"), F.col("off_items")).alias("discounted_aov"),
        rounded_ratio(F.col("full_paid"), F.col("full_items")).alias(
            "non_discounted_aov"
        ),
        _lift_percent(_scaled_mean_difference("paid")).alias("lift_percentage"),
    )


def least_contributors(
    totals: DataFrame, count: int = 100, bucket: Column | None = None
) -> DataFrame:
    """Return the category, payment method and discount combinations with the least revenue share."""
    group_columns = ["category", "payment_method", DISCOUNT]
    revenue = totals.groupBy(group_columns).agg(
        money_sum("paid").alias("category_revenue")
    )
    contribution = percent(F.col("category_revenue"), F.col("total_revenue"))
    return (
        revenue.withColumn(
            "total_revenue", revenue.agg(money_sum("category_revenue")).scalar()
        )
        .select(
            "category_revenue",
            DISCOUNT,
            "category",
            "payment_method",
            "total_revenue",
            contribution.alias("contribution_percentage"),
            discount_bucket() if bucket is None else bucket,
        )
        .orderBy(
            [
                F.asc_nulls_last(name)
                for name in ("contribution_percentage", *group_columns)
            ]
        )
        .limit(count)
    )


def revenue_by_bucket(totals: DataFrame) -> DataFrame:
    """Compute revenue, revenue share and item count per discount bucket."""
    revenue = money_sum("paid")
    total_revenue = F.sum(revenue).over(Window.partitionBy())
    return totals.groupBy(discount_bucket()).agg(
        revenue.alias("bucket_revenue"),
        percent(revenue, total_revenue).alias("contribution_percentage"),
        F.sum("items").alias("order_count"),
    )


def list_price_by_bucket(totals: DataFrame) -> DataFrame:
    """Compute the mean list price (before discount) per bucket."""
    mean_price = rounded_ratio(money_sum("listed"), F.sum("listed_items"))
    return totals.groupBy(discount_bucket()).agg(
        mean_price.alias("avg_list_price_before_discount")
    )


def categories_by_bucket(totals: DataFrame) -> DataFrame:
    """Count items by bucket and category, with each category's share of the bucket."""
    counts = totals.groupBy(discount_bucket(), "category").agg(
        F.sum("items").alias("item_count")
    )
    bucket_totals = counts.groupBy(BUCKET).agg(
        F.sum("item_count").alias("bucket_items")
    )
    return counts.join(F.broadcast(bucket_totals), BUCKET).select(
        *counts.columns,
        share(F.col("item_count"), F.col("bucket_items")).alias("share_pct"),
    )


STUDY_REPORTS = {
    "discount_lift": lift_by_category,
    "revenue_contribution": least_contributors,
    "bucket_revenue": revenue_by_bucket,
    "bucket_list_price": list_price_by_bucket,
    "bucket_category_share": categories_by_bucket,
}


def run_study(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Reload the purchases, write the five reports from that load, and summarise each bucket."""
    purchases = reload_purchases(warehouse, staging)
    totals = materialize(aggregate_sales(purchases, "category", "payment_method"))
    reports = {
        name: build_report(totals) for name, build_report in STUDY_REPORTS.items()
    }
    run_for_each(
        warehouse.spark, lambda name: warehouse.replace(name, reports[name]), reports
    )
    sort_key = F.struct(-F.col("item_count"), F.isnull("category"), "category")
    top_categories = (
        warehouse.read("bucket_category_share")
        .groupBy(BUCKET)
        .agg(
            F.min_by("category", sort_key).alias("top_category"),
            F.min_by("share_pct", sort_key).alias("top_category_share_pct"),
        )
    )
    revenue_window = Window.orderBy(F.desc_nulls_last("bucket_revenue"))
    return (
        warehouse.read("bucket_revenue")
        .join(warehouse.read("bucket_list_price"), BUCKET)
        .join(top_categories, BUCKET)
        .withColumn("revenue_rank", F.rank().over(revenue_window))
    )


def summarize_buckets_by_sales_velocity(
    purchases: DataFrame, base_year: int
) -> DataFrame:
    """Summarise the following year's discount buckets by product sales quartile in ``base_year``.

    Tier 1 has the highest sales velocity; tier 0 holds products with no sales in ``base_year``.
    """
    year = F.col("year")
    sales = materialize(
        purchases.dropna(subset="product_id")
        .groupBy("product_id", F.year("purchase_date").alias("year"), discount_bucket())
        .agg(F.count("*").alias("items"))
    )
    products, metrics = materialize_with_metrics(
        sales.filter(year == base_year)
        .groupBy("product_id")
        .agg(F.sum("items").alias("sold")),
        count=F.count("*"),
    )
    tiers = with_row_number(
        products, "place", [F.desc("sold"), "product_id"]
    ).selectExpr(
        "product_id",
        f"int(1 + {_VELOCITY_TIERS} * (place - 1) div {metrics['count']}) AS speed_tier",
    )
    item_count = F.sum("items")
    return (
        sales.filter(year == base_year + 1)
        .join(tiers, "product_id", "left")
        .fillna({"speed_tier": 0})
        .groupBy("speed_tier", BUCKET)
        .agg(
            item_count.alias("item_count"),
            F.count("*").alias("product_count"),
            share(
                item_count, F.sum(item_count).over(Window.partitionBy("speed_tier"))
            ).alias("share_pct"),
        )
    )


def discount_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean price paid with and without a discount per category, highest lift first."""
    lifts = lift_by_category(aggregate_sales(read_staging(spark, data_dir), "category"))
    return lifts.orderBy(
        F.desc_nulls_first("lift_percentage"), F.asc_nulls_last("category")
    )


def discount_lift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's lift into a list price effect and a markdown effect."""
    priced_purchases = read_staging(spark, data_dir).dropna(
        subset=["price", "final_price"]
    )
    paid_diff = _scaled_mean_difference("paid")
    list_diff = _scaled_mean_difference("listed")
    return _discounted_and_full_price_totals(
        aggregate_sales(priced_purchases, "category")
    ).select(
        "category",
        _lift_percent(paid_diff).alias("lift_pct"),
        _lift_percent(list_diff).alias("list_price_effect_pct"),
        _lift_percent(paid_diff - list_diff).alias("markdown_effect_pct"),
    )


def revenue_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bottom 100 category, payment method and discount combinations by revenue share."""
    totals = aggregate_sales(
        read_staging(spark, data_dir), "category", "payment_method"
    )
    return least_contributors(totals)


def bucket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, revenue share and item count per discount bucket."""
    return revenue_by_bucket(aggregate_sales(read_staging(spark, data_dir)))


def bucket_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean list price per bucket, to show whether discounted items were already cheaper."""
    return list_price_by_bucket(aggregate_sales(read_staging(spark, data_dir)))


def bucket_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's share of a bucket's items, to show whether one category dominates."""
    return categories_by_bucket(
        aggregate_sales(read_staging(spark, data_dir), "category")
    )


def bucket_fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items and revenue by legacy and corrected bucket, to show what the fix reclassified."""
    return (
        read_staging(spark, data_dir)
        .groupBy(
            legacy_discount_bucket().alias("old_bucket"),
            discount_bucket().alias("new_bucket"),
        )
        .agg(
            F.count("*").alias("item_count"), money_sum("final_price").alias("revenue")
        )
    )


def revenue_by_category_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items, buyers and revenue by category and payment method, with subtotals and a total."""
    purchases = read_staging(spark, data_dir)
    buyer_totals = purchases.groupBy("category", "payment_method", "user_id").agg(
        F.count("*").alias("items"), money_sum("final_price").alias("paid")
    )
    grains = F.lit(["both", "category", "payment_method", "total"])
    cube_totals = buyer_totals.cube("category", "payment_method").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("items").alias("item_count"),
        F.count_distinct("user_id").alias("buyers"),
        money_sum_or_zero("paid").alias("revenue"),
    )
    total_revenue = purchases.agg(money_sum("final_price")).scalar()
    return cube_totals.withColumn("total", total_revenue).select(
        "grain",
        "category",
        "payment_method",
        "item_count",
        "buyers",
        "revenue",
        percent(F.col("revenue"), F.col("total")).alias("share_pct"),
    )


def discount_by_product_speed(
    spark: SparkSession, data_dir: str, base_year: int = 2024
) -> DataFrame:
    """Test whether fast-selling products get a medium discount more often the following year."""
    return summarize_buckets_by_sales_velocity(
        cast_purchases(read_staging(spark, data_dir)), base_year
    )


def discount_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full discount analysis from staging and return its summary per bucket."""
    return run_study(Warehouse.temporary(spark), read_staging(spark, data_dir))
