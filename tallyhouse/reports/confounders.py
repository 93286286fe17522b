"""Statistical tests for whether chance or confounding factors explain the discount reports.

If high discounts went to cheaper items or to one category, that could explain a bucket's
revenue. With millions of rows any difference is significant, so effect size is also evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import Z_95
from tallyhouse.operators.columns import first_match
from tallyhouse.plans.purchases import read_staging
from tallyhouse.reports.discounts import BUCKET, discount_bucket, discount_conditions

_ONE_SIDED_Z_95 = 1.645

# Cohen's convention for a small effect.
_EFFECT_SIZE_THRESHOLD = 0.1


def _run_chi_square_tests(purchases: DataFrame, factors: list[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each categorical factor against the bucket.

    The statistic is summed over observed cells only, to avoid building the full contingency table.
    """
    level_window = Window.partitionBy("factor", "level")
    cell_count = F.col("count").cast("double")
    bucket_stats = (
        purchases.select(discount_bucket(), *factors)
        .unpivot(BUCKET, factors, "factor", "level")
        .groupBy("factor", "level", BUCKET)
        .count()
        .withColumn(
            "pull", cell_count * cell_count / F.sum(cell_count).over(level_window)
        )
        .withColumn("opens_level", F.col(BUCKET) == F.min(BUCKET).over(level_window))
        .groupBy("factor", BUCKET)
        .agg(
            F.sum("count").alias("items"),
            F.sum("pull").alias("pull"),
            F.count_if("opens_level").alias("levels"),
        )
    )
    phi_squared = F.greatest(F.expr("sum(pull / items) - 1"), F.lit(0.0))
    level_dof = F.sum("levels") - 1
    bucket_dof = F.count("*") - 1
    return bucket_stats.groupBy("factor").agg(
        F.sum("items").alias("item_count"),
        (F.sum("items") * phi_squared).alias("statistic"),
        (level_dof * bucket_dof).alias("degrees_of_freedom"),
        F.sqrt(F.try_divide(phi_squared, F.least(level_dof, bucket_dof))).alias(
            "effect_size"
        ),
    )


def _run_price_variance_test(purchases: DataFrame) -> DataFrame:
    """Test the share of list price variance explained by the buckets (eta squared).

    Multiplying eta squared by the item count gives a chi-square statistic.
    """
    price = F.col("price").cast("double")
    bucket_stats = (
        purchases.dropna(subset="price")
        .groupBy(discount_bucket())
        .agg(
            F.count("*").alias("items"),
            F.avg(price).alias("mean"),
            F.var_pop(price).alias("var"),
        )
        .withColumn("overall", F.expr("sum(items * mean) OVER () / sum(items) OVER ()"))
    )
    ss_between = F.expr("sum(items * pow(mean - overall, 2))")
    eta_squared = F.try_divide(ss_between, ss_between + F.expr("sum(items * var)"))
    return bucket_stats.groupBy(F.lit("price").alias("factor")).agg(
        F.sum("items").alias("item_count"),
        (F.sum("items") * eta_squared).alias("statistic"),
        (F.count("*") - 1).alias("degrees_of_freedom"),
        F.sqrt(eta_squared).alias("effect_size"),
    )


def _critical_value(degrees_of_freedom: Column) -> Column:
    """Return the chi-square critical value at the 5% level (Wilson-Hilferty approximation)."""
    variance = 2 / (9 * F.nullifzero(degrees_of_freedom))
    return degrees_of_freedom * F.pow(
        1 - variance + _ONE_SIDED_Z_95 * F.sqrt(variance), 3
    )


def run_balance_tests(purchases: DataFrame) -> DataFrame:
    """Return one row each for list price, category and payment method, with a ``verdict``.

    The verdict is 'balanced' if the differences between buckets are not significant, 'negligible'
    if they are significant but the effect size is small, and 'confounder' otherwise.
    """
    is_significant = F.col("statistic") > _critical_value(F.col("degrees_of_freedom"))
    is_material = F.col("effect_size") >= _EFFECT_SIZE_THRESHOLD
    verdict = first_match(
        {"confounder": is_significant & is_material, "negligible": is_significant}
    )
    categorical_results = _run_chi_square_tests(
        purchases, ["category", "payment_method"]
    )
    results = _run_price_variance_test(purchases).unionByName(categorical_results)
    return results.withColumn("verdict", F.coalesce(verdict, F.lit("balanced")))


def compute_lift_intervals(purchases: DataFrame) -> DataFrame:
    """Compute each category's lift with a 95% confidence interval.

    Uses the delta method for a ratio of means.
    """
    agg_exprs = []
    for prefix, condition in discount_conditions().items():
        price = F.when(condition, F.col("final_price"))
        agg_exprs += [
            F.count(price).alias(f"{prefix}_items"),
            F.try_divide(F.sum(price).cast("double"), F.count(price)).alias(
                f"{prefix}_mean"
            ),
            F.try_divide(F.var_samp(price), F.count(price)).alias(f"{prefix}_noise"),
        ]
    baseline_mean = F.nullifzero("full_mean")
    ratio = F.col("off_mean") / baseline_mean
    std_error = F.sqrt(
        F.col("off_noise") + ratio * ratio * F.col("full_noise")
    ) / F.abs(baseline_mean)
    lift = 100 * (ratio - 1)
    margin = 100 * Z_95 * std_error
    category_stats = purchases.groupBy("category").agg(*agg_exprs)
    return category_stats.select(
        "category",
        F.col("off_items").alias("discounted_items"),
        F.col("full_items").alias("undiscounted_items"),
        lift.alias("lift_pct"),
        (lift - margin).alias("lift_low_pct"),
        (lift + margin).alias("lift_high_pct"),
        F.coalesce(F.abs(lift) > margin, F.lit(False)).alias("is_significant"),
    )


def discount_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confidence intervals for discount lift, so that small categories don't mislead."""
    return compute_lift_intervals(read_staging(spark, data_dir))


def discount_balance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether list price, category or payment method differ between discount buckets."""
    return run_balance_tests(read_staging(spark, data_dir))
