"""Gold layer: build and validate a star schema of one transaction fact and five dimensions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ValidationError
from tallyhouse.functions.measures import money_sum, money_sum_or_zero
from tallyhouse.operators.columns import unpivot
from tallyhouse.operators.dedup import count_duplicate_keys
from tallyhouse.operators.joins import is_small, skew_aware_lookup_join
from tallyhouse.plans import dimensions
from tallyhouse.plans.conform import (
    ACCOUNT_MEASURES,
    KEY_COLUMN,
    LABEL_COLUMNS,
    MONTH_COLUMN,
    is_accepted,
    read_conformed,
    deduplicate_transactions,
)
from tallyhouse.plans.dimensions import (
    DIM_DATE,
    DIM_TIME,
    DIMENSION_OF,
    LABEL_DIMENSIONS,
    Tables,
)
from tallyhouse.plans.silver import (
    KEYED_SPLIT_BYTES,
    SILVER,
    select_routed_rows,
    by_month,
    route_rows,
)
from tallyhouse.session import run_for_each, run_concurrently, smaller_splits
from tallyhouse.settings import DEFAULTS, Calendar, Settings
from tallyhouse.sources import scratch
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import count_table_rows, create_small_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FACT = "fact"
STAR_CHECKS = "star_checks"

KeyAssignment = Callable[[Warehouse, DataFrame], None]


class StarCheck(NamedTuple):
    """Result of a star schema check: an observed count and a verdict of 'ok', 'warn' or 'fail'."""

    name: str
    observed: int
    verdict: str = "ok"

    def __str__(self) -> str:
        return f"{self.name} is {self.observed}"


@dataclass(frozen=True)
class Star:
    """A fact table and its dimension tables, keyed by name."""

    fact: DataFrame
    tables: Tables

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Star":
        """Read the current fact and dimension tables from the warehouse."""
        return cls(warehouse.read(FACT), read_dimensions(warehouse))

    @cached_property
    def small_tables(self) -> set[str]:
        """Names of the dimension tables that are small enough to broadcast."""
        return _find_broadcastable_dimensions(self.tables)

    def describe(
        self, totals_df: DataFrame, *join_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Join fact aggregates to the dimensions referenced by ``join_keys``.

        An inner join drops rows with a null join key.
        """
        for key in join_keys:
            dim_df = self.tables[DIMENSION_OF[key]]
            if DIMENSION_OF[key] in self.small_tables:
                totals_df = totals_df.join(F.broadcast(dim_df), key, how)
            else:
                totals_df = materialize(totals_df, compact=True)
                key_counts_df = materialize(totals_df.groupBy(key).count())
                totals_df = skew_aware_lookup_join(
                    totals_df, {key: dim_df}, {key: key_counts_df}, how
                )
        return totals_df


def _find_broadcastable_dimensions(dim_tables: Tables) -> set[str]:
    """Return the fixed-size date and time dimensions, plus any small label dimensions, by name."""
    label_tables = [dimension.table for dimension in LABEL_DIMENSIONS]
    small_flags = run_for_each(
        dim_tables[DIM_DATE].sparkSession, is_small, map(dim_tables.get, label_tables)
    )
    return {
        DIM_DATE,
        DIM_TIME,
        *(table for table, small in zip(label_tables, small_flags) if small),
    }


def read_dimensions(warehouse: Warehouse) -> Tables:
    """Read the five dimension tables, keyed by name."""
    return {table: warehouse.read(table) for table in DIMENSION_OF.values()}


def with_dimension_keys(
    df: DataFrame, dim_tables: Tables, repeatable: bool = True
) -> DataFrame:
    """Add the five dimension keys and ``calendar_weekend``. Unmatched values get a null key.

    If a dimension is too large to broadcast, one pass first finds the frequent labels of all three
    label dimensions, and only rows with a rare label are shuffled. This requires a second scan, so
    input that isn't ``repeatable``, such as rows with generated ids, is materialized first.
    """
    small_tables = _find_broadcastable_dimensions(dim_tables)
    if not (repeatable or small_tables >= set(dim_tables)):
        df = materialize(df, compact=True)
    label_counts_df = (
        None
        if small_tables >= set(dim_tables)
        else materialize(dimensions.count_labels(df))
    )
    date_df = dim_tables[DIM_DATE].selectExpr(
        "full_date AS transaction_date", "date_sk", "is_weekend AS calendar_weekend"
    )
    time_df = dim_tables[DIM_TIME].select("hour", "minute", "time_id")
    df = df.join(F.broadcast(date_df), "transaction_date", "left")
    df = df.join(F.broadcast(time_df), ["hour", "minute"], "left")
    large_dims, key_counts = {}, {}
    for dimension in LABEL_DIMENSIONS:
        dim_df = dim_tables[dimension.table].withColumnRenamed(
            dimension.label, dimension.attribute
        )
        if dimension.table in small_tables:
            df = df.join(F.broadcast(dim_df), dimension.attribute, "left")
        else:
            dim_counts_df = label_counts_df.filter(
                F.col("dimension") == dimension.name
            ).drop("dimension")
            large_dims[dimension.attribute] = dim_df
            key_counts[dimension.attribute] = dim_counts_df.toDF(
                dimension.attribute, "count"
            )
    return skew_aware_lookup_join(df, large_dims, key_counts) if large_dims else df


def _measure_columns() -> list[Column]:
    return [
        F.col("amount"),
        *[F.zeroifnull(name).alias(name) for name in ACCOUNT_MEASURES],
    ]


def fact_rows(silver_df: DataFrame, dim_tables: Tables) -> DataFrame:
    """Build one fact row per silver row. Use the calendar's weekend flag, as few sources send one."""
    fact_df = with_dimension_keys(silver_df, dim_tables).select(
        KEY_COLUMN,
        "source_system",
        F.col("id").alias("source_id"),
        *DIMENSION_OF,
        *_measure_columns(),
        "is_debt",
        F.col("calendar_weekend").alias("is_weekend"),
        "_source_file",
        "ingested_at",
        MONTH_COLUMN,
    )
    return fact_df.sortWithinPartitions(MONTH_COLUMN, "date_sk")


def build_ad_hoc_star(
    silver_df: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> Star:
    """Build a star schema for a single report from rows that aren't stored in a warehouse.

    The fact table has only keys and measures, and its surrogate keys are valid only in this star.
    """
    spark = silver_df.sparkSession
    df = materialize(
        silver_df.select(
            *LABEL_COLUMNS, "transaction_date", "hour", "minute", *_measure_columns()
        )
    )
    members_df = materialize(
        dimensions.count_labels(df).withColumn(
            "member_id", F.monotonically_increasing_id()
        )
    )
    dim_tables = {
        DIM_DATE: dimensions.build_date_dimension(spark, calendar),
        DIM_TIME: dimensions.build_time_dimension(spark),
        **{
            dim.table: dimensions.to_dimension_table(members_df, dim)
            for dim in LABEL_DIMENSIONS
        },
    }
    return Star(
        with_dimension_keys(df, dim_tables).select(*DIMENSION_OF, *_measure_columns()),
        dim_tables,
    )


def run_star_checks(silver_df: DataFrame, star: Star) -> list[StarCheck]:
    """Reconcile a star schema against its silver table.

    A row count mismatch or duplicate keys are a 'fail'. Null dimension keys only 'warn', since
    blank labels and dates outside the calendar are valid in silver.
    """
    row_counts, duplicate_count, orphan_counts = run_concurrently(
        silver_df.sparkSession,
        lambda: count_table_rows({SILVER: silver_df, FACT: star.fact, **star.tables}),
        lambda: count_duplicate_keys(star.fact, KEY_COLUMN),
        star.fact.agg(
            *[F.count_if(F.isnull(key)).alias(key) for key in DIMENSION_OF]
        ).first,
    )

    def expect_zero(name: str, observed: int, severity: str) -> StarCheck:
        return StarCheck(name, observed, severity if observed else "ok")

    return [
        StarCheck("silver_rows", row_counts[SILVER]),
        StarCheck("fact_rows", row_counts[FACT]),
        expect_zero("row_difference", row_counts[FACT] - row_counts[SILVER], "fail"),
        expect_zero("duplicate_keys", duplicate_count, "fail"),
        *[
            expect_zero(f"orphans_{key}", orphan_counts[key], "warn")
            for key in DIMENSION_OF
        ],
        *[StarCheck(f"rows_{table}", row_counts[table]) for table in star.tables],
    ]


def validate_star(warehouse: Warehouse, fact: DataFrame | None = None) -> None:
    """Store and log :func:`run_star_checks` results for the stored fact or its pending replacement.

    Raises:
        ValidationError: If any verdict is 'fail'.
    """
    star = (
        Star.stored(warehouse)
        if fact is None
        else Star(fact, read_dimensions(warehouse))
    )
    checks = run_star_checks(warehouse.read(SILVER), star)
    schema = "check_name string, observed bigint, verdict string"
    warehouse.published().replace(
        STAR_CHECKS, create_small_table(warehouse.spark, checks, schema)
    )
    for check in checks:
        log.log(
            logging.INFO if check.verdict == "ok" else logging.WARNING, "%s", str(check)
        )
    if failures := [str(check) for check in checks if check.verdict == "fail"]:
        raise ValidationError(f"the star is broken: {', '.join(failures)}")


def load_star(
    warehouse: Warehouse,
    assign_keys: KeyAssignment = dimensions.extend_dimensions,
    calendar: Calendar = DEFAULTS.calendar,
) -> None:
    """Build the star schema from stored silver, and publish it atomically if validation passes.

    ``assign_keys`` updates the label dimensions: ``extend_dimensions`` preserves existing keys,
    ``renumber_dimensions`` reassigns them, and ``hash_dimensions`` derives them from the labels.
    """
    silver_df = warehouse.read(SILVER)
    if calendar.grows:
        calendar = dimensions.extend_calendar_for_silver(silver_df, calendar)
    with scratch.scope(warehouse.spark), warehouse.together() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: assign_keys(draft, silver_df),
            lambda: dimensions.replace_date_and_time_dimensions(draft, calendar),
        )
        fact_df = fact_rows(silver_df, read_dimensions(draft))
        with smaller_splits(warehouse.spark, KEYED_SPLIT_BYTES):
            draft.replace(
                FACT,
                fact_df,
                partition_by=MONTH_COLUMN,
                check=partial(validate_star, draft),
            )


def compute_member_totals(star: Star) -> DataFrame:
    """Compute ``fact_rows`` and ``total_amount`` for every member of the label dimensions."""
    dimension_keys = {
        dimension.name: F.col(dimension.key) for dimension in LABEL_DIMENSIONS
    }
    member_keys = ["dimension", "member_id"]
    totals_df = (
        unpivot(star.fact, dimension_keys, member_keys, "amount")
        .groupBy(member_keys)
        .agg(F.count("*").alias("fact_rows"), money_sum("amount").alias("total_amount"))
    )
    return (
        dimensions.union_dimension_members(star.tables)
        .join(totals_df, member_keys, "left")
        .select("dimension", "label", "member_id", "fact_rows", "total_amount")
        .fillna({"fact_rows": 0, "total_amount": 0})
    )


def read_star(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Star:
    """Build a star schema from the bronze tables in ``data_dir`` with :func:`build_ad_hoc_star`."""
    silver_df = deduplicate_transactions(
        read_conformed(spark, data_dir, settings), with_measures=True
    )
    return build_ad_hoc_star(silver_df, settings.calendar)


def create_warehouse_for_star(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    earlier_keys: bool = False,
) -> Warehouse:
    """Create a temporary warehouse containing only the inputs for a star schema.

    Loads silver from ``data_dir`` and, if ``earlier_keys`` is set, its existing label dimensions.
    """
    warehouse = Warehouse.temporary(spark)

    def write_silver() -> None:
        accepted_df = read_conformed(spark, data_dir, settings).filter(is_accepted())
        with scratch.scope(spark), by_month(
            select_routed_rows(route_rows(accepted_df), SILVER)
        ) as sorted_df:
            warehouse.replace(SILVER, sorted_df, partition_by=MONTH_COLUMN)

    def write_dimensions() -> None:
        dimensions.import_dimensions(
            warehouse, dimensions.read_existing_dimensions(spark, data_dir)
        )

    run_concurrently(spark, write_silver, *([write_dimensions] if earlier_keys else []))
    return warehouse


def gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema on existing dimensions, and return the stored fact table."""
    warehouse = create_warehouse_for_star(spark, data_dir, earlier_keys=True)
    load_star(warehouse)
    return warehouse.read(FACT).drop("ingested_at", MONTH_COLUMN)


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema as :func:`gold_star` does, and return its validation results."""
    warehouse = create_warehouse_for_star(spark, data_dir, earlier_keys=True)
    load_star(warehouse)
    return warehouse.read(STAR_CHECKS)


def gold_star_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema with renumbered label keys, and return fact totals per member."""
    warehouse = create_warehouse_for_star(spark, data_dir)
    load_star(warehouse, dimensions.renumber_dimensions)
    return compute_member_totals(Star.stored(warehouse))


def fact_hashed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with label hashes as keys, so loads need no shared state."""
    warehouse = create_warehouse_for_star(spark, data_dir)
    load_star(warehouse, dimensions.hash_dimensions)
    hash_keys = [
        F.col(dimension.key).alias(f"{dimension.name}_key")
        for dimension in LABEL_DIMENSIONS
    ]
    return warehouse.read(FACT).select(
        KEY_COLUMN, "date_sk", "time_id", *hash_keys, "amount"
    )


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with a calendar extended to fit the data, and return yearly totals."""
    warehouse = create_warehouse_for_star(spark, data_dir)
    load_star(warehouse, calendar=Calendar(grows=True))
    star = Star.stored(warehouse)
    default_calendar = DEFAULTS.calendar
    is_added = ~F.col("year").between(
        default_calendar.first_day.year, default_calendar.last_day.year
    )
    daily_totals_df = star.fact.groupBy("date_sk").agg(
        F.count("*").alias("rows"), money_sum("amount").alias("amount")
    )
    return (
        star.tables[DIM_DATE]
        .join(daily_totals_df, "date_sk", "left")
        .groupBy("year", is_added.alias("is_added"))
        .agg(
            F.count("*").alias("day_count"),
            F.zeroifnull(F.sum("rows")).alias("fact_rows"),
            money_sum_or_zero("amount").alias("total_amount"),
        )
    )
