"""Predict transaction failure risk from card type, city, hour and amount.

The model is additive in the log odds, with one effect per feature value, such as ``card=Nano`` or
``hour=3``. Every value in the training data gets an effect, however rare, shrunk towards zero by a
normal prior. The effects are stored in a human-readable table that is joined at scoring time.
"""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.conform import KEY_COLUMN, read_transactions
from tallyhouse.settings import FAIL, SUCCESS
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "failure_risk_weights"
EVALUATION_TABLE = "failure_risk_evaluation"

_INTERCEPT = "base"
_BACKFITTING_ITERATIONS = 2
_PRIOR_VARIANCE = 0.25
_MAX_LOG_ODDS = 15.0

# Partial sums merge in any order. Rounding keeps floating-point noise out of the stored weights.
_WEIGHT_DECIMALS = 4


def _feature_columns() -> dict[str, Column]:
    """Build the categorical features. Null is its own category, and amounts use log2 buckets."""
    values = {
        "card": F.col("card_type"),
        "hour": F.col("hour"),
        "amount": F.floor(F.log2(F.abs("amount") + 1)),
        "city": F.col("city"),
    }
    return {
        name: F.concat_ws("=", F.lit(name), value) for name, value in values.items()
    }


def _sigmoid(log_odds: Column) -> Column:
    clipped = F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS)))
    return 1 / (1 + F.exp(-clipped))


def _estimate_effects(
    counts_df: DataFrame, feature: str, other_log_odds: Column
) -> DataFrame:
    """Estimate the log-odds effect of each value of a feature, holding the other features fixed.

    The prior acts as pseudo-observations that fail at the expected rate.
    """
    row_count = F.sum("rows")
    rate = F.sum(F.col("rows") * _sigmoid(other_log_odds)) / F.sum("rows")
    prior_count = 1 / (_PRIOR_VARIANCE * rate * (1 - rate))
    failures = F.sum("failures") + prior_count * rate
    effect = F.log(failures / (row_count + prior_count - failures) * (1 - rate) / rate)
    weight = F.round(effect, _WEIGHT_DECIMALS).alias("weight")
    return materialize(counts_df.groupBy(feature).agg(weight, row_count.alias("count")))


def train(warehouse: Warehouse, training_df: DataFrame) -> None:
    """Fit the model to the boolean ``failed`` label by backfitting, and save the weights.

    Rows with identical features are pre-aggregated, so iteration cost barely grows with the data.
    """
    features = _feature_columns()
    grouped = training_df.groupBy(
        *[column.alias(feature) for feature, column in features.items()]
    )
    counts_df, totals = materialize_with_metrics(
        grouped.agg(F.count("*").alias("rows"), F.count_if("failed").alias("failures")),
        rows=F.zeroifnull(F.sum("rows")),
        failures=F.zeroifnull(F.sum("failures")),
    )
    failures = totals["failures"]
    successes = totals["rows"] - totals["failures"]
    intercept = round(math.log((failures + 1) / (successes + 1)), _WEIGHT_DECIMALS)
    fitted = {}
    for feature in (
        [*features] * _BACKFITTING_ITERATIONS if failures and successes else []
    ):
        offset = sum(
            (F.col(f"of_{other}") for other in fitted if other != feature),
            F.lit(intercept),
        )
        effects_df = fitted[feature] = _estimate_effects(counts_df, feature, offset)
        joined_df = lookup_join(
            counts_df.drop(f"of_{feature}"),
            effects_df.drop("count"),
            feature,
            counts=effects_df,
        )
        counts_df = materialize(joined_df.withColumnRenamed("weight", f"of_{feature}"))
    schema = "trait string, weight double, count bigint"
    intercept_df = create_small_table(
        warehouse.spark, [(_INTERCEPT, intercept, totals["rows"])], schema
    )
    effect_dfs = [
        df.withColumnRenamed(feature, "trait") for feature, df in fitted.items()
    ]
    warehouse.replace(MODEL_TABLE, union_all([intercept_df, *effect_dfs]))


def score(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add ``fail_probability``, strictly between 0 and 1. Unseen feature values get zero weight."""
    model_df = warehouse.read(MODEL_TABLE)
    scored_df = df.withColumn(
        "log_odds", F.lit(model_df.filter(F.col("trait") == _INTERCEPT).first().weight)
    )
    for feature, column in _feature_columns().items():
        weights_df = model_df.filter(F.col("trait").startswith(feature)).drop("count")
        counts_df = df.groupBy(column.alias("trait")).count()
        scored_df = (
            lookup_join(
                scored_df.withColumn("trait", column),
                weights_df,
                "trait",
                counts=counts_df,
            )
            .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("weight"))
            .drop("weight")
        )
    return scored_df.select(
        *df.columns, _sigmoid(F.col("log_odds")).alias("fail_probability")
    )


def _log_loss(probability: Column) -> Column:
    return -F.avg(
        F.log(F.when(F.col("failed"), probability).otherwise(1 - probability))
    )


def evaluate(training_df: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Return one row with the log loss of the model and of a per-card failure rate baseline."""
    card = _feature_columns()["card"].alias("card")
    smoothed_rate = F.expr("(count_if(failed) + 1) / (count(*) + 2) AS rate")
    rates_df = materialize(training_df.groupBy(card).agg(smoothed_rate))
    return lookup_join(
        scored_df.select(card, "failed", "fail_probability"), rates_df, "card"
    ).agg(
        F.count("*").alias("scored_rows"),
        _log_loss(F.col("fail_probability")).alias("model_log_loss"),
        _log_loss(F.coalesce("rate", F.lit(0.5))).alias("baseline_log_loss"),
    )


def backtest(warehouse: Warehouse, silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on settled transactions before ``cutoff``, score the rest, and log the metrics."""
    is_holdout = F.col("transaction_date") >= F.lit(cutoff.isoformat()).cast("date")
    settled_df = materialize(
        silver_df.filter(
            F.col("status").isin(SUCCESS, FAIL) & F.isnotnull("transaction_date")
        ).select(
            F.when(is_holdout, F.col(KEY_COLUMN)).alias(KEY_COLUMN),
            "card_type",
            "city",
            "hour",
            "amount",
            (F.col("status") == FAIL).alias("failed"),
            is_holdout.alias("is_later"),
        )
    )
    training_df = settled_df.filter("NOT is_later")
    train(warehouse, training_df)
    scored_df = score(warehouse, settled_df.filter("is_later"))
    warehouse.replace(EVALUATION_TABLE, evaluate(training_df, scored_df))
    log.info("failure risk: %s", warehouse.read(EVALUATION_TABLE).first().asDict())
    return scored_df.select(KEY_COLUMN, "failed", "fail_probability")


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on outcomes before ``cutoff`` and predict failure probabilities from that date on."""
    return backtest(
        Warehouse.temporary(spark), read_transactions(spark, data_dir), cutoff
    )
