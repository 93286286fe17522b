"""The five reporting marts: aggregate tables built from the star schema.

Each mart aggregates the fact table by its integer keys before joining the dimensions. Marts use
different dimensions and so exclude different rows, which :func:`reconcile_marts` accounts for.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    rounded_ratio,
    share,
    sum_if,
)
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.ranking import with_ranks
from tallyhouse.plans.dimensions import DIMENSION_OF
from tallyhouse.plans.star import (
    FACT,
    Star,
    load_star,
    read_star,
    read_dimensions,
    create_warehouse_for_star,
)
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.settings import DEFAULTS, FAIL, SUCCESS, WITH_FEES, Settings
from tallyhouse.sources import scratch
from tallyhouse.sources.warehouse import Warehouse

MART_TOTALS = "mart_totals"
DAY = "full_date"

# Status labels included in each outcome count. Other statuses count only toward the total.
_OUTCOME_STATUSES = {
    "success_count": [SUCCESS],
    "fail_count": [FAIL, "Failed"],
    "in_progress_count": ["Pending", "Processing"],
}


@dataclass(frozen=True)
class Mart:
    """An aggregate table that ``shape`` builds from fact totals per ``keys``, joined to dimensions.

    ``count_column`` and ``amount_column`` name the measures reconciled against the fact table.
    """

    name: str
    keys: tuple[str, ...]
    shape: Callable[[DataFrame], DataFrame]
    count_column: str = "txn_count"
    amount_column: str = "total_amount"

    def build(self, star: Star, totals: DataFrame | None = None) -> DataFrame:
        """Build the mart from the fact table, or roll it up from finer-grained ``totals``."""
        rows = _with_txn_count(star.fact) if totals is None else totals
        return self.present(star, rows.groupBy(*self.keys).agg(*_sum_measures()))

    def present(self, star: Star, totals: DataFrame) -> DataFrame:
        """Build the mart from totals that already have one row per non-null key combination."""
        return self.shape(star.describe(totals, *self.keys))


def _with_txn_count(fact: DataFrame) -> DataFrame:
    return fact.withColumn("txn_count", F.lit(1))


def _sum_measures() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        money_sum("amount").alias("amount"),
        money_sum("fees").alias("fees"),
    ]


def _aggregate_outcomes(totals: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Aggregate volume, average amount and outcomes per group. Amounts include every status."""
    status = F.col("status_label")
    count = F.col("txn_count")
    grouped = totals.groupBy(*group_columns).agg(
        F.sum(count).alias("txn_count"),
        money_sum("amount").alias("total_amount"),
        *[
            sum_if(status.isin(labels), count).alias(name)
            for name, labels in _OUTCOME_STATUSES.items()
        ],
    )
    return grouped.withColumns(
        {
            "avg_amount": rounded_ratio(F.col("total_amount"), count),
            "success_rate_pct": share(F.col("success_count"), count),
            "fail_rate_pct": share(F.col("fail_count"), count),
        }
    )


def _build_daily_city_card(totals: DataFrame) -> DataFrame:
    return totals.select(
        "full_date",
        "city_name",
        "card_provider",
        "status_label",
        "txn_count",
        F.col("amount").alias("total_amount"),
        rounded_ratio(F.col("amount"), F.col("txn_count"), places=6).alias(
            "avg_amount"
        ),
        F.col("fees").alias("total_fees"),
    )


def _build_hourly_volume(totals: DataFrame) -> DataFrame:
    hourly_metrics = _aggregate_outcomes(totals, "time_of_day", "hour")
    return hourly_metrics.select(
        "time_of_day",
        "hour",
        "txn_count",
        "total_amount",
        "avg_amount",
        "success_count",
        "fail_count",
        "success_rate_pct",
    )


def _build_success_fail_by_city_card(totals: DataFrame) -> DataFrame:
    city_card_metrics = _aggregate_outcomes(totals, "city_name", "card_provider")
    return city_card_metrics.select(
        "city_name",
        "card_provider",
        F.col("txn_count").alias("total_txns"),
        *_OUTCOME_STATUSES,
        "success_rate_pct",
        "fail_rate_pct",
        "avg_amount",
        "total_amount",
    )


def _build_weekend_vs_weekday(totals: DataFrame) -> DataFrame:
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return _aggregate_outcomes(totals, day_type.alias("day_type")).select(
        "day_type",
        "txn_count",
        "total_amount",
        "avg_amount",
        "success_count",
        "fail_count",
        "success_rate_pct",
        "fail_rate_pct",
    )


def _build_top_cities(totals: DataFrame) -> DataFrame:
    city_metrics = _aggregate_outcomes(totals, "city_name").select(
        "city_name",
        F.col("txn_count").alias("total_txns"),
        F.col("total_amount").alias("total_volume"),
        "avg_amount",
        "success_count",
        "fail_count",
        "fail_rate_pct",
        "success_rate_pct",
    )
    count = F.col("total_txns")
    return with_ranks(
        city_metrics,
        rank_by_volume=count,
        rank_by_fail_rate=F.col("fail_count") / count,
    )


DAILY_CITY_CARD = Mart(
    "mart_daily_city_card",
    ("date_sk", "location_id", "card_id", "status_id"),
    _build_daily_city_card,
)
HOURLY_VOLUME = Mart(
    "mart_hourly_volume", ("time_id", "status_id"), _build_hourly_volume
)
SUCCESS_FAIL_BY_CITY_CARD = Mart(
    "mart_success_fail_by_city_card",
    ("location_id", "card_id", "status_id"),
    _build_success_fail_by_city_card,
    count_column="total_txns",
)
WEEKEND_VS_WEEKDAY = Mart(
    "mart_weekend_vs_weekday", ("date_sk", "status_id"), _build_weekend_vs_weekday
)
TOP_CITIES = Mart(
    "mart_top_cities",
    ("location_id", "status_id"),
    _build_top_cities,
    count_column="total_txns",
    amount_column="total_volume",
)
MARTS = (
    DAILY_CITY_CARD,
    HOURLY_VOLUME,
    SUCCESS_FAIL_BY_CITY_CARD,
    WEEKEND_VS_WEEKDAY,
    TOP_CITIES,
)

_FINEST_GRAINS = [DAILY_CITY_CARD.keys, HOURLY_VOLUME.keys]
_STORED_GRAINS = [
    HOURLY_VOLUME.keys,
    SUCCESS_FAIL_BY_CITY_CARD.keys,
    WEEKEND_VS_WEEKDAY.keys,
]


def load_marts(warehouse: Warehouse) -> None:
    """Atomically rebuild all five marts from a single scan of the fact table.

    The daily mart is partitioned by day. Totals for the other four are persisted in
    ``mart_totals``, so that :func:`add_to_marts` never has to rescan existing facts.
    """
    star = Star.stored(warehouse)
    with scratch.scope(warehouse.spark), warehouse.together() as txn:
        totals = scratch.materialize(
            _aggregate_by_grains(_with_txn_count(star.fact), _FINEST_GRAINS),
            compact=True,
        )
        daily = DAILY_CITY_CARD.present(star, totals).hint("rebalance", DAY)
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(DAILY_CITY_CARD.name, daily, partition_by=DAY),
            lambda: _replace_coarse_marts(
                txn, star, _aggregate_by_grains(totals, _STORED_GRAINS)
            ),
        )


def marts_are_current(warehouse: Warehouse, fact_version: int) -> bool:
    """Return whether the marts were last refreshed from this version of the fact table."""
    return warehouse.loads(MART_TOTALS)[-1:] == [f"fact-{fact_version}"]


def add_to_marts(
    warehouse: Warehouse, new_facts: DataFrame, relinked_facts: DataFrame
) -> list[date]:
    """Atomically merge new fact rows into all five marts, and return the overwritten dates.

    ``relinked_facts`` are existing fact rows whose dates may have just been added to the date
    dimension. They are new only to the two marts that require a date.
    """
    star = Star(new_facts, read_dimensions(warehouse))
    stored_totals = warehouse.read(MART_TOTALS)
    newly_linked = relinked_facts.join(
        F.broadcast(stored_totals.select("date_sk").distinct()), "date_sk", "left_anti"
    )
    batch_totals = [
        _aggregate_by_grains(_with_txn_count(new_facts), _FINEST_GRAINS).withColumn(
            "is_added", F.lit(True)
        ),
        _aggregate_by_grains(
            _with_txn_count(newly_linked), [DAILY_CITY_CARD.keys]
        ).withColumn("is_added", F.lit(False)),
    ]
    with scratch.scope(warehouse.spark), warehouse.together() as txn:
        totals = scratch.materialize(union_all(batch_totals))
        increments = [
            _aggregate_by_grains(totals.filter("is_added"), _STORED_GRAINS),
            _aggregate_by_grains(
                totals.filter("NOT is_added"), [WEEKEND_VS_WEEKDAY.keys]
            ),
        ]
        updated_totals = (
            union_all([stored_totals, *increments])
            .groupBy(*DIMENSION_OF)
            .agg(*_sum_measures())
        )
        refreshed_days, _ = run_concurrently(
            warehouse.spark,
            lambda: _update_daily_partitions(txn, DAILY_CITY_CARD.build(star, totals)),
            lambda: _replace_coarse_marts(txn, star, updated_totals),
        )
    return refreshed_days


def _aggregate_by_grains(rows: DataFrame, grains: Sequence[Sequence[str]]) -> DataFrame:
    """Aggregate at several grains. A mart's inner joins drop rows of grains that lack its keys."""
    return rows.groupingSets(grains, *sorted(set().union(*grains))).agg(
        *_sum_measures()
    )


def _replace_coarse_marts(warehouse: Warehouse, star: Star, totals: DataFrame) -> None:
    warehouse.replace(MART_TOTALS, totals, load=f"fact-{warehouse.version(FACT)}")
    stored_totals = warehouse.read(MART_TOTALS)
    run_for_each(
        warehouse.spark,
        lambda mart: warehouse.replace(mart.name, mart.build(star, stored_totals)),
        [mart for mart in MARTS if mart is not DAILY_CITY_CARD],
    )


def _update_daily_partitions(warehouse: Warehouse, increment: DataFrame) -> list[date]:
    """Merge an increment into the daily mart. The collected dates are bounded by the calendar."""
    increment = scratch.materialize(increment)
    days = sorted(increment.agg(F.collect_set(DAY)).first()[0])
    combined = warehouse.read(DAILY_CITY_CARD.name, partitions=days).unionByName(
        increment
    )
    totals = (
        combined.withColumnsRenamed({"total_amount": "amount", "total_fees": "fees"})
        .groupBy(DAY, "city_name", "card_provider", "status_label")
        .agg(*_sum_measures())
    )
    rows = DAILY_CITY_CARD.shape(totals).hint("rebalance", DAY)
    warehouse.replace_partitions(DAILY_CITY_CARD.name, rows, DAY)
    return days


def reconcile_marts(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> DataFrame:
    """Return each mart's totals and the number of fact rows it excludes because of a null key."""
    mart_summaries = union_all(
        warehouse.read(mart.name).agg(
            F.lit(mart.name).alias("mart"),
            F.count("*").alias("mart_rows"),
            F.zeroifnull(F.sum(mart.count_column)).alias("txn_count"),
            money_sum_or_zero(mart.amount_column).alias("total_amount"),
        )
        for mart in marts
    )
    null_key_counts = [
        F.count_if(F.greatest(*map(F.isnull, mart.keys))).alias(mart.name)
        for mart in marts
    ]
    excluded_counts = (
        Star.stored(warehouse)
        .fact.agg(*null_key_counts)
        .unpivot([], None, "mart", "unlinked_rows")
    )
    return mart_summaries.join(excluded_counts, "mart")


def marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five marts from one star schema, and reconcile each with the fact table."""
    warehouse = create_warehouse_for_star(spark, data_dir, WITH_FEES)
    load_star(warehouse)
    load_marts(warehouse)
    return reconcile_marts(warehouse)


def _publish_mart(
    spark: SparkSession, data_dir: str, mart: Mart, settings: Settings = DEFAULTS
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(mart.name, mart.build(read_star(spark, data_dir, settings)))
    return warehouse.read(mart.name)


def mart_daily_city_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transaction counts, amounts and fees per day, city, card and status."""
    return _publish_mart(spark, data_dir, DAILY_CITY_CARD, WITH_FEES)


def mart_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish volume and outcomes per hour of the day."""
    return _publish_mart(spark, data_dir, HOURLY_VOLUME).orderBy("hour")


def mart_success_fail_by_city_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish success and failure rates per city and card, highest transaction count first."""
    return _publish_mart(spark, data_dir, SUCCESS_FAIL_BY_CITY_CARD).orderBy(
        F.desc("total_txns")
    )


def mart_weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish volume and outcomes for weekends versus weekdays."""
    return _publish_mart(spark, data_dir, WEEKEND_VS_WEEKDAY)


def mart_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all cities, ranked by transaction count and by failure rate."""
    return _publish_mart(spark, data_dir, TOP_CITIES)
