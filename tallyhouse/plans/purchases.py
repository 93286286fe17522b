"""The typed e-commerce purchases table, loaded from staging data with two date formats."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import ValidationError
from tallyhouse.functions.times import ISO_DATE, matches_format, parse_date
from tallyhouse.operators.columns import first_match
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = "staging_ecom_data"
PURCHASES = "ecom_data"

DAY_FIRST = "dd-MM-yyyy"
DATE_FORMATS = {"DMY (DD-MM-YYYY)": DAY_FIRST, "ISO (YYYY-MM-DD)": ISO_DATE}


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged purchases from a data directory: one row per item, with the date as a string."""
    return read_table(spark, data_dir, STAGING)


def parse_staged_date() -> Column:
    """Parse the staged date in either format; null if neither matches or the date is invalid."""
    raw_date = F.col("purchase_date")
    return F.coalesce(
        *[parse_date(raw_date, pattern) for pattern in DATE_FORMATS.values()]
    )


def _date_format_name() -> Column:
    raw_date = F.col("purchase_date")
    return first_match(
        {
            name: matches_format(raw_date, pattern)
            for name, pattern in DATE_FORMATS.items()
        }
    )


def cast_purchases(staging: DataFrame) -> DataFrame:
    """Return all staged rows with ``purchase_date`` parsed as a date."""
    return staging.withColumn("purchase_date", parse_staged_date())


def profile_dates(staging: DataFrame) -> DataFrame:
    """Count rows per date format, most frequent first. Unmatched values are listed individually."""
    format_type = F.coalesce(
        _date_format_name(), F.concat(F.lit("UNMATCHED: "), "purchase_date")
    )
    counts = staging.groupBy(format_type.alias("format_type")).agg(
        F.count("*").alias("row_count")
    )
    return counts.orderBy(F.desc("row_count"), "format_type")


def reload_purchases(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Log the staged date formats, atomically overwrite the typed table, and return it.

    Raises:
        ValidationError: If the written and staged row counts differ. The existing table is left
            unchanged.
    """
    format_counts = (
        staging.groupBy(F.coalesce(_date_format_name(), F.lit("unmatched")))
        .count()
        .collect()
    )
    log.info("staged dates by format: %s", dict(format_counts))
    staged_count = sum(row_count for _, row_count in format_counts)

    def validate_row_count(written: DataFrame) -> None:
        if (loaded_count := written.count()) != staged_count:
            raise ValidationError(
                f"{loaded_count} purchases were loaded, but {staged_count} are staged"
            )

    warehouse.replace(PURCHASES, cast_purchases(staging), check=validate_row_count)
    return warehouse.read(PURCHASES)


def get_earliest_purchases(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the earliest purchases, each with a row number and the table's total row count."""
    tiebreakers = [name for name in purchases.columns if name != "purchase_date"]
    sort_order = [F.asc_nulls_last(name) for name in ("purchase_date", *tiebreakers)]
    earliest = purchases.orderBy(sort_order).limit(limit)
    return earliest.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("row_no"),
        "*",
        purchases.agg(F.count("*")).scalar().alias("table_rows"),
    )


def ecom_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the typed purchase table from staging, and return it."""
    return reload_purchases(Warehouse.temporary(spark), read_staging(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged dates by format, to show which formats a load must handle."""
    return profile_dates(read_staging(spark, data_dir))


def parse_date_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every staged date as day-first, simulating a load that assumes a single format."""
    parsed_date = parse_date(F.col("purchase_date"), DAY_FIRST)
    return read_staging(spark, data_dir).withColumn("purchase_date", parsed_date)


def retype_date_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchases, cast the date column to string, and return the table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(PURCHASES, cast_purchases(read_staging(spark, data_dir)))
    warehouse.retype(PURCHASES, "purchase_date", "string")
    return warehouse.read(PURCHASES)


def earliest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest typed purchases and the total row count as a spot check."""
    return get_earliest_purchases(cast_purchases(read_staging(spark, data_dir)))
