"""Distinguish data entry errors from valid large amounts without labels or a fixed threshold.

Log amounts are modelled as an intercept plus card type, city and ID effects. The residuals follow
a mixture: a zero-mean Gaussian for valid amounts, the same Gaussian offset by an integer for each
decimal shift, and a uniform component for arbitrary errors. The mixture is fitted to a histogram
of the residuals, whose size is independent of the row count.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.conform import KEY_COLUMN, read_transactions, transaction_key
from tallyhouse.settings import AMOUNT_CEILING, DEFAULTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.warehouse import Warehouse

MIXTURE_TABLE = "amount_error_mixture"

_FACTORS = ("card_type", "city", "id")
_DECIMAL_SHIFTS = (-3, -2, -1, 1, 2, 3)
_BINS_PER_DIGIT = 100
_MONEY_DIGITS = 18
_MIN_STDDEV = 0.02
_EM_ITERATIONS = 200

# Shrink each effect towards zero by adding this many pseudo-observations with zero residual.
_PRIOR_ROWS = 3

# Clip residuals to this many stddevs when fitting effects. Smaller decimal shifts are undetectable.
_INLIER_STDDEVS = 3


def _effect_table_name(factor: str) -> str:
    return f"amount_effect_of_{factor}"


def _factor_level(factor: str) -> Column:
    return F.concat_ws("=", F.lit(factor), factor).alias("level")


def _with_residual(df: DataFrame, intercept: float) -> DataFrame:
    return df.filter("amount <> 0").withColumn(
        "leftover", F.log10(F.abs("amount")) - intercept
    )


def _subtract_effect(
    df: DataFrame, warehouse: Warehouse, factor: str, transactions_df: DataFrame
) -> DataFrame:
    """Subtract a factor's effect from the residuals, counting hot keys in the pre-join input."""
    effects_df = warehouse.read(_effect_table_name(factor))
    grouped_by_level = transactions_df.groupBy(_factor_level(factor))
    joined_df = lookup_join(
        df.select("*", _factor_level(factor)),
        effects_df,
        "level",
        counts=grouped_by_level.count(),
    )
    residual = F.col("leftover") - F.zeroifnull("effect")
    return joined_df.withColumn("leftover", residual).select(df.columns)


def _compute_residual_histogram(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted residual bin centres and counts, using a bin width of 0.01 in log10 units."""
    bins = sorted(
        df.groupBy(F.rint(F.col("leftover") * _BINS_PER_DIGIT)).count().collect()
    )
    values, counts = np.array(bins or [(0, 1)], dtype=float).T
    return values / _BINS_PER_DIGIT, counts


def _estimate_median_and_stddev(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the median and a standard deviation estimated from the IQR, assuming normality."""
    quartile_ranks = counts.sum() * np.array([0.25, 0.5, 0.75])
    q1, median, q3 = values[np.searchsorted(counts.cumsum(), quartile_ranks)]
    return float(median), max(float(q3 - q1) / 1.349, _MIN_STDDEV)


def _fit_mixture(
    values: np.ndarray, counts: np.ndarray
) -> tuple[dict[int | None, float], float]:
    """Fit a weight per decimal shift (0: valid, None: uniform noise) and a shared stddev by EM."""
    _, stddev = _estimate_median_and_stddev(values, counts)
    shifts = [
        0,
        *[shift for shift in _DECIMAL_SHIFTS if abs(shift) > _INLIER_STDDEVS * stddev],
    ]
    squared_errors = (values[:, None] - np.array(shifts)) ** 2
    weights = np.array([0.99, *[0.01 / len(shifts)] * len(shifts)])
    for _ in range(_EM_ITERATIONS):
        normal_pdfs = np.exp(-squared_errors / (2 * stddev**2)) / (
            stddev * np.sqrt(2 * np.pi)
        )
        joint = weights * np.column_stack(
            [normal_pdfs, np.full(len(values), 1 / _MONEY_DIGITS)]
        )
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        weights = (expected_counts.sum(axis=0) + 0.5) / (
            counts.sum() + 0.5 * len(weights)
        )
        variance = np.average(squared_errors, weights=expected_counts[:, :-1])
        stddev = max(float(np.sqrt(variance)), _MIN_STDDEV)
    return dict(zip([*shifts, None], weights.tolist())), stddev


def train(warehouse: Warehouse, transactions_df: DataFrame) -> None:
    """Fit and save the model. The input is scanned five times, so materialize it first."""
    intercept, stddev = _estimate_median_and_stddev(
        *_compute_residual_histogram(_with_residual(transactions_df, 0.0))
    )
    residuals_df = _with_residual(transactions_df, intercept)
    clip_limit = F.lit(_INLIER_STDDEVS * stddev)
    effect = F.sum(F.greatest(-clip_limit, F.least("leftover", clip_limit))) / (
        F.count("*") + _PRIOR_ROWS
    )
    for factor in _FACTORS:
        effects_df = residuals_df.groupBy(_factor_level(factor)).agg(
            F.round(effect, 4).alias("effect")
        )
        warehouse.replace(_effect_table_name(factor), effects_df)
        residuals_df = _subtract_effect(
            residuals_df, warehouse, factor, transactions_df
        )
    weights, stddev = _fit_mixture(*_compute_residual_histogram(residuals_df))
    components = [
        (shift, weight, intercept, stddev) for shift, weight in weights.items()
    ]
    schema = "slip int, share double, centre double, spread double"
    warehouse.replace(
        MIXTURE_TABLE, create_small_table(warehouse.spark, components, schema)
    )


def score(warehouse: Warehouse, transactions_df: DataFrame) -> DataFrame:
    """Score every non-zero amount with the saved model.

    Adds ``usual_amount`` (expected magnitude for the ID, card and city), ``error_probability``
    and ``likely_amount``, which corrects a decimal shift when that is the most likely component.
    """
    components = warehouse.read(MIXTURE_TABLE).collect()
    residuals_df = _with_residual(transactions_df, components[0].centre)
    for factor in _FACTORS:
        residuals_df = _subtract_effect(
            residuals_df, warehouse, factor, transactions_df
        )
    amount = F.col("amount")
    residual = F.col("leftover")

    def weighted_density(component) -> Column:
        if component.slip is None:
            return F.lit(component.share / _MONEY_DIGITS)
        peak_density = component.share / (component.spread * float(np.sqrt(2 * np.pi)))
        return peak_density * F.exp(
            -F.pow((residual - component.slip) / component.spread, 2) / 2
        )

    densities = {
        component.slip: weighted_density(component) for component in components
    }
    candidates = [
        F.struct(density.alias("density"), F.lit(shift or 0).alias("slip"))
        for shift, density in densities.items()
    ]
    best_shift = F.greatest(*candidates)["slip"]
    return residuals_df.select(
        *transactions_df.columns,
        (F.abs(amount) / F.pow(10.0, residual)).try_cast(MONEY).alias("usual_amount"),
        (1 - densities[0] / sum(densities.values())).alias("error_probability"),
        (amount / F.pow(10.0, F.nullifzero(best_shift)))
        .try_cast(MONEY)
        .alias("likely_amount"),
    )


def amount_entry_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount's entry error probability and whether it exceeds the fixed ceiling."""
    uncapped_settings = replace(DEFAULTS, amount_ceiling=10 ** (_MONEY_DIGITS - 2))
    transactions_df = materialize(
        read_transactions(spark, data_dir, uncapped_settings).drop(KEY_COLUMN)
    )
    warehouse = Warehouse.temporary(spark)
    train(warehouse, transactions_df)
    return score(warehouse, transactions_df).select(
        transaction_key(),
        "source_system",
        "id",
        "amount",
        "usual_amount",
        "error_probability",
        (F.col("error_probability") > 0.5).alias("is_suspect"),
        "likely_amount",
        (F.abs("amount") > AMOUNT_CEILING).alias("above_fixed_ceiling"),
    )
