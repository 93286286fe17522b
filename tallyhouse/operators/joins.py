"""Joins that handle key skew on the left side."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.columns import (
    estimate_row_bytes,
    is_one_of,
    make_temp_column_names,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

SMALL_TABLE_SETTING = "spark.tallyhouse.smallTableBytes"

_SMALL_TABLE_BYTES = 32 * 1024 * 1024
_MAX_HOT_KEYS = 2000
_MAX_SALTS = 512
_SALTS_PER_PARTITION = 8
_BYTES_PER_BITMAP_WORD = 24
_KEYS_PER_BITMAP_WORD = 16

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
JoinType = Literal["left", "inner"]


def small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, to broadcast or process in a single task."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(_SMALL_TABLE_BYTES)))


def is_small(table: DataFrame) -> bool:
    """Check whether a materialized table fits in one task, based on its in-memory size.

    A small size on disk is not enough, as duplicate rows and long strings compress very well. The
    file size check only avoids scanning tables that are clearly too large.
    """
    max_bytes = small_table_bytes(table.sparkSession)
    if not files.fits_size_limit(table, max_bytes):
        return False
    return (
        table.agg(F.sum(estimate_row_bytes(table.schema))).first()[0] or 0
    ) <= max_bytes


def _collect_hot_key_counts(counts: DataFrame, most: int) -> dict[int, int]:
    return dict(
        counts.select("_hash", "count").orderBy(F.desc("count"), "_hash").take(most)
    )


def among_most_frequent(
    hash_sql: str, counts: DataFrame, most: int = _MAX_HOT_KEYS
) -> Column:
    """Test whether a hash is in the top ``most`` of a DataFrame of ``_hash`` and ``count``."""
    return is_one_of(hash_sql, _collect_hot_key_counts(counts, most))


def split_by_membership(
    df: DataFrame, table: DataFrame, key: str, join_once: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) by whether their key exists in a materialized table.

    If the table has too many keys to broadcast, a bitmap of their hashes is broadcast instead, and
    only candidate matches are shuffled. The join key must have the same type on both sides.
    ``join_once`` materializes the joined candidates, for results that are read several times.
    """
    keys_df = table.select(key)
    if is_small(keys_df):
        keys_df = F.broadcast(keys_df)
        return df.join(keys_df, key, "left_anti"), df.join(keys_df, key, "left_semi")
    excluded_df, candidates_df = split_by_bitmap(df, keys_df, key)
    if join_once:
        (match_flag,) = make_temp_column_names(df, "_held")
        flags_df = keys_df.distinct().withColumn(match_flag, F.lit(True)).hint("merge")
        joined_df = materialize(candidates_df.join(flags_df, key, "left"), compact=True)
        unmatched_df = (
            joined_df.filter(F.isnull(match_flag))
            .drop(match_flag)
            .unionByName(excluded_df)
        )
        return unmatched_df, joined_df.filter(match_flag).drop(match_flag)
    keys_df = keys_df.hint("merge")
    unmatched_df = candidates_df.join(keys_df, key, "left_anti").unionByName(
        excluded_df
    )
    return unmatched_df, candidates_df.join(keys_df, key, "left_semi")


def _bitmap_word_count(spark: SparkSession) -> int:
    return small_table_bytes(spark) // _BYTES_PER_BITMAP_WORD


def should_use_bitmap(spark: SparkSession, key_count: int) -> bool:
    """Check whether a bitmap is smaller than ``key_count`` keys and has few false positives."""
    num_words = _bitmap_word_count(spark)
    return num_words < key_count <= num_words * _KEYS_PER_BITMAP_WORD


def split_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches using a small bitmap of the keys.

    The bitmap is a blocked Bloom filter: each key sets three bits of one word, so a single lookup
    rules out nearly every absent key.
    """
    num_words = _bitmap_word_count(df.sparkSession)
    if not num_words:
        return df.limit(0), df
    word_col, bits_col = make_temp_column_names(df, "_word", "_bits")
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_index = (F.shiftrightunsigned(key_hash, 18) % num_words).alias(word_col)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bitmap_df = materialize(
        keys_df.groupBy(word_index).agg(F.bit_or(mask).alias(bits_col)), compact=True
    )
    joined_df = df.select("*", word_index).join(
        F.broadcast(bitmap_df), word_col, "left"
    )
    is_set = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    return joined_df.filter(~is_set).drop(word_col, bits_col), joined_df.filter(
        is_set
    ).drop(word_col, bits_col)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: JoinType = "left",
    counts: DataFrame | None = None,
    frequent_keys: int = _MAX_HOT_KEYS,
) -> DataFrame:
    """Join a materialized lookup table with unique keys: broadcast if small, otherwise salted."""
    if is_small(table):
        return df.join(F.broadcast(table), key, how)
    return salted_lookup_join(df, table, key, how, counts, frequent_keys)


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: JoinType = "left",
    counts: DataFrame | None = None,
    frequent_keys: int = _MAX_HOT_KEYS,
) -> DataFrame:
    """Join a materialized lookup table of any size with unique keys, in one scan of ``df``.

    Hot keys are salted by input partition ID, which is stable across task retries, and their
    lookup rows are replicated once per salt. Nothing is broadcast, even if the table is small on
    disk. The join key must have the same type on both sides.

    ``counts`` holds each key and its ``count`` in ``df``. Omitting it costs an extra scan.
    """
    if counts is None:
        counts = df.groupBy(F.xxhash64(key).alias("_hash")).count()
    else:
        counts = counts.select(F.xxhash64(key).alias("_hash"), "count")
    num_salts = _salt_count_by_frequency(f"xxhash64({key})", counts, frequent_keys)
    (salt_col,) = make_temp_column_names(df, "_salt")
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )


def skew_aware_lookup_join(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    counts: Mapping[str, DataFrame],
    how: JoinType = "left",
) -> DataFrame:
    """Join materialized lookup tables of any size, shuffling only the rows with a rare key.

    ``tables`` and ``counts`` map each join key to its inputs for :func:`salted_lookup_join`. Each
    table's hot keys are broadcast, and a second scan of ``df`` joins the remaining rows to the
    full tables. If any table has no hot keys, all rows use the salted join in a single scan.
    """

    def apply_salted_joins(left_df: DataFrame) -> DataFrame:
        for key, table in tables.items():
            left_df = salted_lookup_join(left_df, table, key, how, counts[key])
        return left_df

    match_flags = make_temp_column_names(df, *[f"_common_{key}" for key in tables])
    joined_df, is_resolved = df, F.lit(True)
    for match_flag, (key, table) in zip(match_flags, tables.items()):
        hot_df = _select_broadcast_rows(table, key, counts[key])
        if hot_df is None:
            return apply_salted_joins(df)
        joined_df = joined_df.join(
            F.broadcast(hot_df.withColumn(match_flag, F.lit(True))), key, "left"
        )
        is_resolved &= F.isnull(key) | F.isnotnull(match_flag)
    rare_df = apply_salted_joins(joined_df.filter(~is_resolved).select(df.columns))
    resolved_df = (
        joined_df.filter(is_resolved)
        if how == "left"
        else joined_df.dropna(subset=match_flags)
    )
    return resolved_df.drop(*match_flags).unionByName(rare_df)


def _select_broadcast_rows(
    table: DataFrame, key: str, counts: DataFrame
) -> DataFrame | None:
    """Return the lookup rows worth broadcasting, or None if there are none.

    Each key gets a byte budget proportional to its frequency, so the selected rows stay within
    the broadcast limit.
    """
    max_bytes = small_table_bytes(table.sparkSession)
    if not (max_bytes and (total_count := counts.agg(F.sum("count")).first()[0])):
        return None
    (budget_col,) = make_temp_column_names(table, "_room")
    budgets_df = counts.select(
        key, (F.col("count") / total_count * max_bytes).alias(budget_col)
    ).hint("merge")
    eligible_df = table.join(budgets_df, key).filter(
        estimate_row_bytes(table.schema) <= F.col(budget_col)
    )
    hot_df, metrics = materialize_with_metrics(
        eligible_df.drop(budget_col), compact=True, rows=F.count("*")
    )
    return hot_df if metrics["rows"] else None


def _salt_count_by_frequency(hash_sql: str, counts: DataFrame, most: int) -> Column:
    """Return each key's salt count: a power of two that scales with its frequency, or 1 if rare.

    Total replication across all keys is therefore bounded by the shuffle partition count.
    """
    hot_key_counts = _collect_hot_key_counts(counts, most)
    hashes_by_salt_count = defaultdict(list)
    salt_budget = _SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    rows_per_salt = sum(hot_key_counts.values()) // salt_budget + 1
    for key_hash, count in hot_key_counts.items():
        if count > rows_per_salt:
            hashes_by_salt_count[2 ** (count // rows_per_salt).bit_length()].append(
                key_hash
            )
    cases = [
        F.when(is_one_of(hash_sql, hashes), num_salts)
        for num_salts, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to every row, without shuffling a whole group to one task.

    Each aggregate is ``(F.sum | F.min | F.max, column)``. Groups are salted by ``salt_by``, a
    column that varies within a group, and only the partial aggregates are merged. Keys must not
    be null.
    """
    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_MAX_SALTS)))
    partial_df = salted_df.groupBy(salted_keys).agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted_df.join(totals_df, salted_keys).drop("_salt")
