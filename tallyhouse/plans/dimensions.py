"""Star schema dimensions: generated date and time dimensions, and three label dimensions.

The label dimensions are processed together as (``dimension``, ``label``) rows, so silver is
scanned once for all three. Typos make their cardinality grow with the data, so nothing here
assumes they fit in a single task.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_non_empty, replace_values
from tallyhouse.operators.columns import first_match, unpivot, union_all
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.plans.conform import read_transactions
from tallyhouse.session import run_for_each, run_concurrently
from tallyhouse.settings import DEFAULTS, Calendar
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.warehouse import Warehouse


class LabelDimension(NamedTuple):
    """A dimension with ``key`` and ``label`` columns for the values of one silver ``attribute``."""

    name: str
    attribute: str
    key: str
    label: str

    @property
    def table(self) -> str:
        """The name of the dimension table."""
        return f"dim_{self.name}"


CARD = LabelDimension("card", "card_type", "card_id", "card_provider")
LOCATION = LabelDimension("location", "city", "location_id", "city_name")
STATUS = LabelDimension("status", "status", "status_id", "status_label")
LABEL_DIMENSIONS = (CARD, LOCATION, STATUS)

DIM_DATE = "dim_date"
DIM_TIME = "dim_time"

# Maps each foreign key in the fact table to the dimension table it references.
DIMENSION_OF = {"date_sk": DIM_DATE, "time_id": DIM_TIME} | {
    dimension.key: dimension.table for dimension in LABEL_DIMENSIONS
}

MEMBER_COLUMNS = ["dimension", "label"]
ATTRIBUTE_LABEL_COLUMNS = ["attribute", "label"]

# Inclusive hour range of each time-of-day bucket. All other hours are "Night".
_TIMES_OF_DAY = {"Morning": (5, 11), "Afternoon": (12, 16), "Evening": (17, 20)}

Tables = Mapping[str, DataFrame]


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Build the date dimension: one row per day, keyed by the integer ``yyyyMMdd``."""
    day_count = (calendar.last_day - calendar.first_day).days + 1
    first_day = F.lit(calendar.first_day.isoformat()).cast("date")
    dates_df = spark.range(0, day_count, numPartitions=1).select(
        F.date_add(first_day, F.col("id").cast("int")).alias("full_date")
    )
    return dates_df.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.day("full_date").alias("day"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.weekday("full_date").isin(*calendar.weekend).alias("is_weekend"),
    )


def extend_calendar_for_silver(
    silver: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> Calendar:
    """Extend the calendar with contiguous years that have transactions in silver."""
    return extend_calendar_with_years(
        silver.agg(F.collect_set(F.year("transaction_date"))).first()[0], calendar
    )


def extend_calendar_with_years(years: Collection[int], calendar: Calendar) -> Calendar:
    """Expand the calendar to whole years and add any ``years`` contiguous with its range.

    Years separated by a gap, such as 1970 from an unset clock, are excluded.
    """
    first_year = calendar.first_day.year
    last_year = calendar.last_day.year
    while first_year - 1 in years:
        first_year -= 1
    while last_year + 1 in years:
        last_year += 1
    return replace(
        calendar, first_day=date(first_year, 1, 1), last_day=date(last_year, 12, 31)
    )


def build_time_dimension(spark: SparkSession) -> DataFrame:
    """Build the time dimension: one row per minute of the day, keyed by the integer ``HHmm``."""
    minutes_df = spark.range(0, 24 * 60, numPartitions=1).selectExpr(
        "int(id div 60) AS hour", "int(id % 60) AS minute"
    )
    hour = F.col("hour")
    time_of_day = first_match(
        {name: hour.between(*bounds) for name, bounds in _TIMES_OF_DAY.items()}
    )
    return minutes_df.select(
        (hour * 100 + F.col("minute")).alias("time_id"),
        "hour",
        "minute",
        F.coalesce(time_of_day, F.lit("Night")).alias("time_of_day"),
    )


def replace_date_and_time_dimensions(
    warehouse: Warehouse, calendar: Calendar = DEFAULTS.calendar
) -> None:
    """Generate the date and time dimensions and overwrite their tables."""
    spark = warehouse.spark
    run_concurrently(
        spark,
        lambda: warehouse.replace(DIM_DATE, build_date_dimension(spark, calendar)),
        lambda: warehouse.replace(DIM_TIME, build_time_dimension(spark)),
    )


def count_labels(silver: DataFrame) -> DataFrame:
    """Count silver rows per ``dimension`` and ``label`` as ``label_rows``, ignoring blank labels."""
    attributes = {
        dimension.name: F.col(dimension.attribute) for dimension in LABEL_DIMENSIONS
    }
    return (
        unpivot(silver, attributes, MEMBER_COLUMNS)
        .filter(is_non_empty(F.col("label")))
        .groupBy(MEMBER_COLUMNS)
        .agg(F.count("*").alias("label_rows"))
    )


def union_dimension_members(tables: Tables) -> DataFrame:
    """Union the label dimensions in ``tables`` as ``dimension``, ``label`` and ``member_id``."""
    return union_all(
        tables[dimension.table].select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.label).alias("label"),
            F.col(dimension.key).alias("member_id"),
        )
        for dimension in LABEL_DIMENSIONS
        if dimension.table in tables
    )


def map_dimension_to_attribute(df: DataFrame) -> DataFrame:
    """Replace the ``dimension`` column with the corresponding silver ``attribute`` name."""
    attribute_by_dimension = {
        dimension.name: dimension.attribute for dimension in LABEL_DIMENSIONS
    }
    return df.withColumn(
        "attribute", replace_values(F.col("dimension"), attribute_by_dimension)
    ).drop("dimension")


def to_dimension_table(members_df: DataFrame, dimension: LabelDimension) -> DataFrame:
    """Select one dimension from :func:`union_dimension_members` output, in its table's schema."""
    return members_df.filter(F.col("dimension") == dimension.name).select(
        F.col("member_id").alias(dimension.key), F.col("label").alias(dimension.label)
    )


def assign_member_ids(labels_df: DataFrame) -> DataFrame:
    """Assign materialized labels a ``member_id``, from 1 in code point order per dimension."""
    return with_row_number(labels_df, "member_id", ["label"], within=["dimension"])


def extend_dimensions(warehouse: Warehouse, silver: DataFrame) -> None:
    """Append new labels to each dimension, with surrogate keys continuing from its maximum.

    Existing keys never change, so fact rows stay valid. Missing tables are created, and existing
    tables with no new labels are skipped.
    """
    table_names = [dimension.table for dimension in LABEL_DIMENSIONS]
    existing_tables = {
        table: warehouse.read(table) for table in table_names if warehouse.exists(table)
    }
    new_labels_df, max_ids = count_labels(silver).select(MEMBER_COLUMNS), {}
    if existing_tables:
        existing_df = union_dimension_members(existing_tables)
        new_labels_df = new_labels_df.join(existing_df, MEMBER_COLUMNS, "left_anti")
        max_ids = dict(existing_df.groupBy("dimension").max("member_id").collect())
    count_exprs = {
        d.name: F.count_if(F.col("dimension") == d.name) for d in LABEL_DIMENSIONS
    }
    new_labels_df, new_counts = materialize_with_metrics(new_labels_df, **count_exprs)
    dimensions_to_write = [
        d
        for d in LABEL_DIMENSIONS
        if new_counts[d.name] or d.table not in existing_tables
    ]
    if not dimensions_to_write:
        return
    numbered_df = assign_member_ids(new_labels_df)

    def append_members(dimension: LabelDimension) -> None:
        surrogate_key = F.col("member_id") + max_ids.get(dimension.name, 0)
        new_members_df = to_dimension_table(
            numbered_df.withColumn("member_id", surrogate_key), dimension
        )
        warehouse.append(dimension.table, new_members_df)

    run_for_each(warehouse.spark, append_members, dimensions_to_write)


def renumber_dimensions(warehouse: Warehouse, silver: DataFrame) -> None:
    """Rebuild the label dimensions from silver with new keys, invalidating existing fact rows."""
    _replace_label_dimensions(
        warehouse, assign_member_ids(materialize(count_labels(silver)))
    )


def hash_dimensions(warehouse: Warehouse, silver: DataFrame) -> None:
    """Rebuild the label dimensions from silver, keyed by :func:`hashed_key`."""
    labels_df = materialize(count_labels(silver))
    _replace_label_dimensions(
        warehouse, labels_df.withColumn("member_id", hashed_key(F.col("label")))
    )


def hashed_key(label: Column) -> Column:
    """Hash the label into a deterministic key that is consistent across independent loads."""
    return F.when(is_non_empty(label), F.sha2(label, 256))


def _replace_label_dimensions(warehouse: Warehouse, members_df: DataFrame) -> None:
    run_for_each(
        warehouse.spark,
        lambda dimension: warehouse.replace(
            dimension.table, to_dimension_table(members_df, dimension)
        ),
        LABEL_DIMENSIONS,
    )


def read_existing_dimensions(spark: SparkSession, data_dir: str) -> Tables:
    """Read previously loaded label dimensions from ``data_dir``, keyed by table name."""
    tables = read_tables(
        spark, data_dir, [f"stored_{d.table}" for d in LABEL_DIMENSIONS]
    )
    return {name.removeprefix("stored_"): df for name, df in tables.items()}


def import_dimensions(warehouse: Warehouse, tables: Tables) -> None:
    """Copy existing dimensions into the warehouse so later loads reuse their keys."""
    run_for_each(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )


def flag_new_members(members_df: DataFrame, existing_tables: Tables) -> DataFrame:
    """Add an ``is_new`` flag that is true for members not in ``existing_tables``."""
    existing_df = union_dimension_members(existing_tables).select(
        *MEMBER_COLUMNS, F.lit(False).alias("is_new")
    )
    return members_df.join(existing_df, MEMBER_COLUMNS, "left").fillna({"is_new": True})


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new cards, cities and statuses into the existing dimensions and return all members."""
    warehouse = Warehouse.temporary(spark)
    existing_tables = read_existing_dimensions(spark, data_dir)
    import_dimensions(warehouse, existing_tables)
    extend_dimensions(warehouse, read_transactions(spark, data_dir))
    return flag_new_members(
        union_dimension_members(
            {name: warehouse.read(name) for name in existing_tables}
        ),
        existing_tables,
    )


def _with_fact_row_counts(
    dimension_df: DataFrame, silver: DataFrame, join_keys: list[str]
) -> DataFrame:
    counts_df = silver.groupBy(join_keys).agg(F.count("*").alias("fact_rows"))
    joined_df = dimension_df.join(counts_df, join_keys, "left").fillna({"fact_rows": 0})
    return joined_df.select(*dimension_df.columns, "fact_rows")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with the transaction count per day."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(DIM_DATE, build_date_dimension(spark))
    silver = read_transactions(spark, data_dir).withColumnRenamed(
        "transaction_date", "full_date"
    )
    return _with_fact_row_counts(warehouse.read(DIM_DATE), silver, ["full_date"])


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension and return it with the transaction count per minute of the day."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(DIM_TIME, build_time_dimension(spark))
    silver = read_transactions(spark, data_dir)
    return _with_fact_row_counts(warehouse.read(DIM_TIME), silver, ["hour", "minute"])
