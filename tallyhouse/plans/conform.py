"""Conform bronze rows from any source into typed, normalized, validated and keyed transactions.

These transformations have no side effects, so full loads, merges, streams and audits can share them.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY, parse_flag, parse_integer, parse_money
from tallyhouse.functions.text import normalize_label, is_non_empty
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.columns import (
    first_match,
    union_all,
    with_missing_columns,
    with_columns_no_pushdown,
)
from tallyhouse.operators.dedup import get_first_per_key
from tallyhouse.settings import ACCOUNT_COLUMNS, DEFAULTS, Settings, Source
from tallyhouse.sources.tables import read_tables

KEY_COLUMN = "transaction_key"
MONTH_COLUMN = "transaction_month"
UNDATED_MONTH = 0
LABEL_COLUMNS = ["status", "card_type", "city"]
TIME_PART_COLUMNS = ["transaction_date", "hour", "minute", "second"]
NATURAL_KEY_COLUMNS = [
    "source_system",
    "id",
    *LABEL_COLUMNS,
    *TIME_PART_COLUMNS,
    "amount",
]
ACCOUNT_MEASURES = ["fees", "discount", "balance_before"]
LINEAGE_COLUMNS = ["_source_file", "ingested_at"]
REJECT_REASONS = ["invalid_time", "missing_amount", "amount_out_of_range", "missing_id"]

_PARSED_COLUMNS = ["happened_at", "amount", "id"]

BronzeFrames = Mapping[str, DataFrame]


def conform(bronze_dfs: BronzeFrames, settings: Settings = DEFAULTS) -> DataFrame:
    """Union all sources into a common schema and set ``reject_reason`` on invalid rows.

    ``bronze_dfs`` maps each source name to a batch or streaming DataFrame. The raw ``time`` and
    account columns are retained for the quarantine table. No shuffle is required.
    """
    combined_df = union_all(
        _cast_source_columns(bronze_dfs[source.name], source)
        for source in settings.sources
    )
    # Block pushdown into the union so later steps are planned and compiled once, not per source.
    typed_df = with_columns_no_pushdown(
        combined_df, **{name: F.col(name) for name in _PARSED_COLUMNS}
    )
    label_exprs = {
        name: normalize_label(F.col(name), settings.synonyms[name])
        for name in LABEL_COLUMNS
    }
    normalized_df = with_missing_columns(
        typed_df, {"fees": MONEY, **ACCOUNT_COLUMNS}
    ).withColumns(label_exprs)
    return with_reject_reason(normalized_df, settings)


def parse_source_values(df: DataFrame, source: Source) -> dict[str, Column]:
    """Return expressions that parse bronze ``time``, ``amount`` and ``id``, with null on failure."""
    dtypes = dict(df.dtypes)
    amount, account_id = F.col("amount"), F.col("id")
    return {
        "time": parse_time(F.col("time"), source.time_pattern),
        "amount": (
            parse_money(amount)
            if dtypes["amount"] == "string"
            else amount.try_cast(MONEY)
        ),
        "id": (
            parse_integer(account_id)
            if dtypes["id"] == "string"
            else account_id.try_cast("bigint")
        ),
    }


def _cast_source_columns(df: DataFrame, source: Source) -> DataFrame:
    parsed_exprs = parse_source_values(df, source)
    columns = {
        "source_system": F.lit(source.name),
        "happened_at": parsed_exprs.pop("time"),
        **parsed_exprs,
    }
    if source.fees_column in df.columns:
        columns["fees"] = F.col(source.fees_column).try_cast(MONEY)
    typed_df = df.withColumns(columns)
    if source.adjust:
        typed_df = source.adjust(typed_df)
    optional_columns = [
        name for name in ("fees", *ACCOUNT_COLUMNS) if name in typed_df.columns
    ]
    return typed_df.selectExpr(
        "source_system",
        *LABEL_COLUMNS,
        "time",
        *_PARSED_COLUMNS,
        *LINEAGE_COLUMNS,
        *optional_columns,
    )


def convert_currency(rate: int | Decimal) -> Callable[[DataFrame], DataFrame]:
    """Return a ``Source.adjust`` transform that multiplies amounts by an exchange rate."""
    return lambda df: df.withColumn("amount", (F.col("amount") * rate).try_cast(MONEY))


def with_reject_reason(typed_df: DataFrame, settings: Settings) -> DataFrame:
    """Split ``happened_at`` into date and time parts and record each row's first failed rule.

    A missing time is allowed, but an unparseable time is rejected.
    """
    happened_at = F.col("happened_at")
    amount = F.col("amount")
    reject_rules = {
        "invalid_time": is_non_empty(F.col("time")) & happened_at.isNull(),
        "missing_amount": amount.isNull(),
        "amount_out_of_range": F.abs(amount) > settings.amount_ceiling,
        "missing_id": F.col("id").isNull(),
    }
    return typed_df.withColumns(
        {
            "transaction_date": happened_at.cast("date"),
            "hour": F.hour(happened_at),
            "minute": F.minute(happened_at),
            "second": F.second(happened_at),
            "is_debt": amount < 0,
            "reject_reason": first_match(reject_rules),
        }
    ).drop("happened_at")


def is_accepted() -> Column:
    """Return a predicate matching conformed rows that pass all validation rules."""
    return F.col("reject_reason").isNull()


def transaction_key_text(prefix: str = "") -> Column:
    """Concatenate the natural key columns. The source's ``id`` is reused, so it is not unique.

    Pass a ``prefix`` such as ``"old."`` to read the key columns from a struct.
    """
    return F.concat_ws("||", *[prefix + name for name in NATURAL_KEY_COLUMNS])


def transaction_key() -> Column:
    """Return the SHA-256 hash of :func:`transaction_key_text`.

    Plans add this column last because it is wide and doesn't compress.
    """
    return F.sha2(transaction_key_text(), 256).alias(KEY_COLUMN)


def month_partition(date_column: Column) -> Column:
    """Return the ``yyyyMM`` partition key for silver and fact rows, or ``UNDATED_MONTH`` if null."""
    return F.coalesce(
        F.year(date_column) * 100 + F.month(date_column), F.lit(UNDATED_MONTH)
    ).alias(MONTH_COLUMN)


def _weekend_flag() -> Column:
    return parse_flag(F.col("is_weekend").cast("string"))


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: earliest ingested first, with values as tiebreakers.

    Label and time columns are included because the key skips nulls, so duplicates can differ in them.
    """
    return _dedup_order_with(*ACCOUNT_MEASURES, _weekend_flag(), "_source_file")


def _dedup_order_with(*tiebreakers: Column | str) -> list[Column]:
    columns = ["ingested_at", "field", *LABEL_COLUMNS, *TIME_PART_COLUMNS, *tiebreakers]
    return [F.asc_nulls_last(column) for column in columns]


def _cast_to_money(column_names: Sequence[str]) -> list[Column]:
    return [F.col(name).try_cast(MONEY).alias(name) for name in column_names]


def as_silver(conformed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project conformed rows to the silver schema, plus any ``extra_columns``."""
    return conformed_df.select(
        transaction_key(),
        *NATURAL_KEY_COLUMNS,
        "is_debt",
        *_cast_to_money(ACCOUNT_MEASURES),
        _weekend_flag().alias("is_weekend"),
        *LINEAGE_COLUMNS,
        month_partition(F.col("transaction_date")),
        *extra_columns,
    )


def as_quarantine(conformed_df: DataFrame) -> DataFrame:
    """Project conformed rows to the quarantine schema, which retains enough to replay them."""
    input_columns = [
        "status",
        "time",
        "card_type",
        "city",
        "amount",
        "id",
        *LINEAGE_COLUMNS,
    ]
    derived_columns = [
        *TIME_PART_COLUMNS,
        "is_debt",
        "source_system",
        transaction_key(),
        "reject_reason",
    ]
    return conformed_df.select(
        *input_columns, *derived_columns, *ACCOUNT_COLUMNS, "fees"
    )


def build_silver_rows(conformed_df: DataFrame) -> DataFrame:
    """Return one accepted row per key in the silver schema, without writing the table."""
    return as_silver(
        get_first_per_key(
            conformed_df.filter(is_accepted()), transaction_key_text(), dedup_order()
        )
    )


def deduplicate_transactions(
    conformed_df: DataFrame, with_measures: bool = False
) -> DataFrame:
    """Deduplicate like :func:`build_silver_rows`, returning only the hashed and natural keys.

    Set ``with_measures`` to include the account measures. Only the tiebreakers needed to determine
    the output are used, so other columns are never read or shuffled.
    """
    measures = ACCOUNT_MEASURES if with_measures else []
    deduped_df = get_first_per_key(
        conformed_df.filter(is_accepted()),
        transaction_key_text(),
        _dedup_order_with(*measures),
    )
    return deduped_df.select(
        transaction_key(), *NATURAL_KEY_COLUMNS, *_cast_to_money(measures)
    )


def read_bronze(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> BronzeFrames:
    """Read the bronze tables in ``data_dir``, each named after its source."""
    return read_tables(spark, data_dir, settings.source_names)


def read_conformed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the bronze tables in ``data_dir`` and apply :func:`conform`."""
    return conform(read_bronze(spark, data_dir, settings), settings)


def read_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conform the bronze tables in ``data_dir`` and apply :func:`deduplicate_transactions`."""
    return deduplicate_transactions(read_conformed(spark, data_dir, settings))
