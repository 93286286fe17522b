"""The legacy warehouse, for consumers that still read its tables.

It cleaned each source into a separate table with source-specific rules, stored money as floats and
times as strings, and assigned fact surrogate keys in scan order. The inconsistencies between
sources are preserved deliberately to match the existing tables.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import parse_float
from tallyhouse.functions.text import (
    normalize_label,
    is_non_empty,
    replace_substrings,
    replace_values,
)
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.columns import (
    first_match,
    trim_text_columns,
    with_columns_no_pushdown,
)
from tallyhouse.plans import dimensions
from tallyhouse.plans.dimensions import DIM_DATE, DIM_TIME, DIMENSION_OF, Tables
from tallyhouse.plans.star import with_dimension_keys
from tallyhouse.settings import (
    AMOUNT_CEILING,
    SYNONYMS,
    TRX_10K,
    TRX_99,
    TRX_EXTRA_10K,
    TRX_SMALL,
    Source,
)
from tallyhouse.sources.tables import read_table, count_table_rows
from tallyhouse.sources.warehouse import SchemaRule, Warehouse

log = logging.getLogger(__name__)

REJECT_LOG = "legacy_reject_log"
LEGACY_FACT = "legacy_fact"

# Legacy label corrections. They are case-sensitive, and their order matters.
_STATUS_MAPPING = {"Failed": "Fail", "Succeed": "Success"}
_CARD_MAPPING = {
    "Mastercard": "Master Card",
    "Mastcard": "Master Card",
    "Master-card": "Master Card",
    "Vsa": "Visa Card",
    "Visa": "Visa Card",
}
_EXTRA_CARD_REPLACEMENTS = {"Mastercard": "Master Card"}
_SMALL_CARD_REPLACEMENTS = {"Vsa": "Visa", "MasterCard": "Master Card"}
_SMALL_CITY_REPLACEMENTS = {"TEHRAN": "Tehran", "THR": "Tehran"}

# The (start, length) of each part in 'yyyy-MM-dd HH:mm:ss'.
_TIME_PART_SLICES = {
    "date": (1, 10),
    "clock": (12, 8),
    "hour": (12, 2),
    "minute": (15, 2),
    "second": (18, 2),
}


def _with_time_parts(
    rows: DataFrame, source: Source, strict: bool, *parts: str
) -> DataFrame:
    """Parse ``time`` as UTC and add its zero-padded parts. If ``strict``, fail on invalid values."""
    raw_time = F.col("time")
    iso = parse_time(raw_time, source.time_pattern).cast("string")
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit(f"{source.name} has an unparsable time: "), raw_time)
        )
        iso = F.coalesce(iso, F.when(raw_time.isNotNull(), parse_error))
    columns = {part: F.substring("_iso", *_TIME_PART_SLICES[part]) for part in parts}
    utc_timestamp = F.concat("_iso", F.lit("Z")).cast("timestamp")
    return (
        rows.withColumn("_iso", iso)
        .withColumns({"time": utc_timestamp, **columns})
        .drop("_iso")
    )


def _signed_debt() -> Column:
    return F.when(F.col("amount") < 0, F.col("amount")).cast("double")


def clean_10k(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Clean ``trx_10k``, formatting date and time as strings and adding a debt flag."""
    parts = ["date", "clock", "hour", "minute", "second"]
    cleaned = {
        "status": replace_substrings(F.initcap("status"), _STATUS_MAPPING),
        "time": F.col("clock"),
        "card_type": replace_values(F.initcap("card_type"), _CARD_MAPPING),
        "city": normalize_label(F.col("city"), SYNONYMS["city"]),
        "is_debt": F.col("amount") < 0,
    }
    return (
        _with_time_parts(rows, TRX_10K, strict, *parts)
        .withColumns(cleaned)
        .drop("clock")
    )


def clean_99(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Clean ``trx_99``, preserving the raw time and copying negative amounts to ``debt``."""
    rows = rows.withColumn("time_raw", F.col("time"))
    cleaned = {
        "status": replace_values(F.initcap("status"), _STATUS_MAPPING),
        "card_type": replace_values(F.initcap("card_type"), _CARD_MAPPING),
        "city": normalize_label(F.col("city"), SYNONYMS["city"]),
        "debt": _signed_debt(),
    }
    return _with_time_parts(rows, TRX_99, strict, "date", "hour", "minute").withColumns(
        cleaned
    )


def clean_extra(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Clean ``trx_extra_10k`` with minimal label corrections, then trim all string columns."""
    cleaned = {
        "status": replace_substrings(F.initcap("status"), _STATUS_MAPPING),
        "card_type": replace_substrings(
            F.initcap("card_type"), _EXTRA_CARD_REPLACEMENTS
        ),
        "city": F.initcap("city"),
        "amount": parse_float(F.col("amount")),
    }
    parsed = _with_time_parts(
        rows, TRX_EXTRA_10K, strict, "date", "hour", "minute", "second"
    )
    return trim_text_columns(parsed.withColumns(cleaned))


def clean_small(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Clean ``trx_small``, replacing substrings in the raw card and city without trimming."""
    cleaned = {
        "status": F.initcap("status"),
        "card_type": replace_substrings(F.col("card_type"), _SMALL_CARD_REPLACEMENTS),
        "city": replace_substrings(F.col("city"), _SMALL_CITY_REPLACEMENTS),
        "amount": parse_float(F.col("amount")),
    }
    parsed = _with_time_parts(rows, TRX_SMALL, strict, "date", "hour", "minute")
    return parsed.withColumns(cleaned).withColumn("debt", _signed_debt())


_SOURCE_CLEANERS: dict[
    str, tuple[Callable[[DataFrame, bool], DataFrame], SchemaRule]
] = {
    TRX_10K.name: (clean_10k, "merge"),
    TRX_99.name: (clean_99, "merge"),
    TRX_EXTRA_10K.name: (clean_extra, "merge"),
    TRX_SMALL.name: (clean_small, "replace"),
}


def load_legacy_silver(
    warehouse: Warehouse, source: Source, bronze: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite and return the source's legacy silver table. No rows are rejected.

    An unparsable time becomes null; if ``strict``, it fails the load and the table is unchanged.
    """
    clean, schema_rule = _SOURCE_CLEANERS[source.name]
    table = f"legacy_silver_{source.name}"
    warehouse.replace(table, clean(bronze, strict), schema_rule)
    return warehouse.read(table)


def log_rejects(
    warehouse: Warehouse, source: Source, bronze: DataFrame, load: str = ""
) -> None:
    """Overwrite the source's accepted table and append invalid rows to the reject log.

    Validation is less strict than in silver: only large positive amounts are out of range, and null
    amounts and ids pass. A load that would change the accepted table's schema fails before
    anything is logged.
    """
    amount = F.col("amount")
    parsed = with_columns_no_pushdown(
        bronze.withColumnRenamed("time", "time_raw"),
        time=parse_time(F.col("time_raw"), source.time_pattern),
        amount_parsed=(
            parse_float(amount) if source.columns["amount"] == "string" else amount
        ),
    )
    # Spark orders NaN above every number, so NaN is out of range too.
    rules = {
        "invalid_time": is_non_empty(F.col("time_raw")) & F.isnull("time"),
        "non_numeric_amount": amount.isNotNull() & F.isnull("amount_parsed"),
        "amount_out_of_range": F.col("amount_parsed") > AMOUNT_CEILING,
    }
    reason = first_match(rules)
    warehouse.replace(
        f"legacy_accepted_{source.name}", parsed.filter(reason.isNull()), schema="keep"
    )
    rejected = parsed.filter(reason.isNotNull()).select(
        F.lit(source.name).alias("source_system"),
        "status",
        "time_raw",
        "card_type",
        "city",
        "amount_parsed",
        "_source_file",
        reason.alias("reject_reason"),
    )
    warehouse.append(REJECT_LOG, rejected, load)


def load_row_keyed_fact(
    warehouse: Warehouse, cleaned: DataFrame, dim_tables: Tables
) -> None:
    """Overwrite the legacy fact table from :func:`clean_extra` output, and log table row counts.

    No dimension members are added. ``transaction_sk`` is unique but not stable across runs.
    """
    # Assign IDs right after the scan: after a shuffle, a retried task could assign different IDs.
    typed = cleaned.withColumns(
        {
            "transaction_sk": F.monotonically_increasing_id(),
            "transaction_date": F.col("date").cast("date"),
            "hour": F.col("hour").cast("int"),
            "minute": F.col("minute").cast("int"),
        }
    )
    fact = with_dimension_keys(typed, dim_tables, repeatable=False).select(
        "transaction_sk",
        F.col("id").alias("transaction_id"),
        *DIMENSION_OF,
        "amount",
        F.zeroifnull("field").alias("fees"),
        F.zeroifnull("discount").alias("discount"),
        F.zeroifnull("balance_before").alias("balance_before"),
        "is_weekend",
        "_source_file",
    )
    warehouse.replace(LEGACY_FACT, fact)
    for table, row_count in count_table_rows(
        {LEGACY_FACT: warehouse.read(LEGACY_FACT), **dim_tables}
    ).items():
        log.info("%s: %d rows", table, row_count)


def _build_legacy_silver(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    bronze = read_table(spark, data_dir, source.name)
    return load_legacy_silver(Warehouse.temporary(spark), source, bronze).drop(
        "ingested_at"
    )


def legacy_silver_10k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy silver table for ``trx_10k``."""
    return _build_legacy_silver(spark, data_dir, TRX_10K)


def legacy_silver_99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy silver table for ``trx_99``."""
    return _build_legacy_silver(spark, data_dir, TRX_99)


def legacy_silver_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy silver table for ``trx_extra_10k``."""
    return _build_legacy_silver(spark, data_dir, TRX_EXTRA_10K)


def legacy_silver_small(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy silver table for ``trx_small``."""
    return _build_legacy_silver(spark, data_dir, TRX_SMALL)


def legacy_reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``trx_99``, then ``trx_small``, with the legacy rules, and return the reject log."""
    warehouse = Warehouse.temporary(spark)
    for source in (TRX_99, TRX_SMALL):
        log_rejects(warehouse, source, read_table(spark, data_dir, source.name))
    return warehouse.read(REJECT_LOG)


def legacy_fact_row_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the legacy fact table, looking up keys in the existing dimensions."""
    warehouse = Warehouse.temporary(spark)
    dim_tables = {
        DIM_DATE: dimensions.build_date_dimension(spark),
        DIM_TIME: dimensions.build_time_dimension(spark),
        **dimensions.read_existing_dimensions(spark, data_dir),
    }
    cleaned = clean_extra(read_table(spark, data_dir, TRX_EXTRA_10K.name))
    load_row_keyed_fact(warehouse, cleaned, dim_tables)
    return warehouse.read(LEGACY_FACT)
