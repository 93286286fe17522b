"""Estimate the effect of discounts on monthly product sales.

Product popularity confounds the discount effect, so both models compare months within each
product. Both are closed-form estimators that need only a few aggregations and no iteration.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import Z_95
from tallyhouse.operators.columns import first_match, with_columns_no_pushdown
from tallyhouse.plans.purchases import read_staging, cast_purchases
from tallyhouse.reports.discounts import BUCKET, DISCOUNT, NO_DISCOUNT, discount_bucket
from tallyhouse.sources.scratch import materialize


def _prepare_monthly_purchases(purchases_df: DataFrame) -> DataFrame:
    """Add ``month`` and keep rows with a product, month and 0-100 discount (null becomes 0)."""
    valid_df = purchases_df.fillna({DISCOUNT: 0}).filter(
        F.col(DISCOUNT).between(0, 100)
    )
    with_month_df = with_columns_no_pushdown(
        valid_df, month=F.trunc("purchase_date", "month")
    )
    return with_month_df.dropna(subset=["product_id", "month"])


def estimate_demand_factors(purchases_df: DataFrame) -> DataFrame:
    """Estimate each category's monthly sales multiplier per 10 percentage points of discount.

    Uses least-squares regression of log sales on the mean discount, with product fixed effects.
    """
    product_months_df = (
        _prepare_monthly_purchases(purchases_df.dropna(subset="category"))
        .groupBy("category", "product_id", "month")
        .agg(F.avg(DISCOUNT).alias("x"), F.log(F.count("*")).alias("y"))
    )
    # Rounding errors when merging partial moments can give constant values a non-zero variance.
    weight = F.when(F.min("x") < F.max("x"), F.count("*"))
    product_stats_df = product_months_df.groupBy("category", "product_id").agg(
        F.count("*").alias("cells"),
        (weight * F.var_pop("x")).alias("xx"),
        (weight * F.covar_pop("x", "y")).alias("xy"),
    )
    return product_stats_df.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.sum("cells").alias("cell_count"),
        F.exp(10 * F.try_divide(F.sum("xy"), F.sum("xx"))).alias("demand_factor"),
    )


def _aggregate_sales_by_offer(purchases_df: DataFrame) -> DataFrame:
    """Aggregate ``months``, ``sales`` and shop ``traffic`` by product and monthly offer bucket."""
    product_months_df = materialize(
        _prepare_monthly_purchases(purchases_df)
        .groupBy("product_id", "month", DISCOUNT)
        .count()
        .groupBy("product_id", "month")
        .agg(
            F.max_by(DISCOUNT, F.struct("count", -F.col(DISCOUNT))).alias(DISCOUNT),
            F.sum("count").alias("sold"),
        )
    )
    monthly_totals_df = product_months_df.groupBy("month").agg(
        F.sum("sold").alias("all_sold")
    )
    # Offers in months with no sales are unobserved. For Poisson counts, treating one sale as zero
    # exactly corrects this zero truncation: E[n if n > 1 | n > 0] is the untruncated mean.
    return (
        product_months_df.join(F.broadcast(monthly_totals_df), "month")
        .filter("all_sold > sold")
        .groupBy("product_id", discount_bucket())
        .agg(
            F.count("*").alias("months"),
            F.expr("double(sum(if(sold > 1, sold, 0))) AS sales"),
            F.expr("double(sum(all_sold - sold)) AS traffic"),
        )
    )


def estimate_offer_effects(purchases_df: DataFrame) -> DataFrame:
    """Estimate each discount bucket's sales rate ratio against the no-discount baseline.

    A product's monthly offer is its most common discount that month. Its sales are normalized by
    the sales of all other products in the same month to control for seasonality.

    Returns:
        ``naive_ratio`` pools all products. ``causal_ratio`` is the Mantel-Haenszel rate ratio
        stratified by product, with a 95% confidence interval that assumes independent products.
        ``selection_ratio`` is naive over causal; above 1, the bucket favours popular products.
        The estimate is causal if offers don't depend on short-term, product-specific demand.
    """
    product_window = Window.partitionBy("product_id")
    is_baseline = F.col(BUCKET) == NO_DISCOUNT
    baseline_cols = {
        f"base_{name}": F.max(F.when(is_baseline, F.col(name))).over(product_window)
        for name in ("sales", "traffic")
    }
    strata_df = (
        _aggregate_sales_by_offer(purchases_df)
        .withColumns(baseline_cols)
        .selectExpr(
            "*",
            "sales * base_traffic / (traffic + base_traffic) AS treated",
            "base_sales * traffic / (traffic + base_traffic) AS untreated",
        )
    )
    bucket_stats_df = strata_df.groupBy(BUCKET).agg(
        F.sum("months").alias("product_months"),
        F.count("treated").alias("compared_products"),
        F.expr("sum(sales) / sum(traffic) AS rate"),
        F.expr("try_divide(sum(treated), sum(untreated)) AS ratio"),
        F.expr("sum(treated) AS t"),
        F.expr("sum(treated * treated) AS tt"),
        F.expr("sum(treated * untreated) AS tu"),
        F.expr("sum(untreated * untreated) AS uu"),
    )
    ratio = F.col("ratio")
    log_ratio_stderr = F.expr(
        "try_divide(sqrt(greatest(tt - 2 * ratio * tu + ratio * ratio * uu, 0)), t)"
    )
    ci_factor = F.when(F.col("compared_products") > 1, F.exp(Z_95 * log_ratio_stderr))
    naive_ratio = F.try_divide(
        "rate", F.max(F.when(is_baseline, F.col("rate"))).over(Window.partitionBy())
    )
    findings = {
        "raises sales": ratio / ci_factor > 1,
        "lowers sales": ratio * ci_factor < 1,
    }
    return bucket_stats_df.select(
        BUCKET,
        "product_months",
        "compared_products",
        naive_ratio.alias("naive_ratio"),
        ratio.alias("causal_ratio"),
        (ratio / ci_factor).alias("causal_low"),
        (ratio * ci_factor).alias("causal_high"),
        F.try_divide(naive_ratio, ratio).alias("selection_ratio"),
        F.coalesce(first_match(findings), F.lit("no clear effect")).alias("finding"),
    ).filter(~is_baseline)


def discount_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discount effect on sales per category, controlling for product popularity."""
    return estimate_demand_factors(cast_purchases(read_staging(spark, data_dir)))


def discount_causal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the causal effect of discounts on sales, separating it from selection bias."""
    return estimate_offer_effects(cast_purchases(read_staging(spark, data_dir)))
