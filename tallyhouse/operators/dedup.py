"""Deduplication and duplicate key detection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeysError
from tallyhouse.operators.columns import estimate_row_bytes, union_all
from tallyhouse.operators.joins import (
    among_most_frequent,
    is_small,
    split_by_bitmap,
    small_table_bytes,
    split_by_membership,
    should_use_bitmap,
)
from tallyhouse.session import more_tasks
from tallyhouse.sources.scratch import materialize, materialize_with_metrics, scope

IS_FIRST = "is_first"

# Hashes only select candidates for an exact key comparison. With a billion distinct keys, about
# one in a thousand collides at this width.
_HASH_BITS = 40
_BYTES_PER_HASH = 16
_SHUFFLED_BYTES_PER_HASH = 8

# Counting this many distinct hashes uses about 170 MB per task.
_HASHES_PER_TASK = 2_000_000


def _marked(
    rows: DataFrame, key: Column, order: Sequence[Column], *groups: str
) -> DataFrame:
    """Set ``is_first`` on the first row of each key, or of each group within a key."""
    # Sorting by the hash first compares eight bytes, not keys with long common prefixes.
    window = Window.partitionBy("_key_hash", "_key", *groups).orderBy(*order)
    return (
        rows.withColumn("_key", key)
        .withColumn("_key_hash", F.xxhash64("_key"))
        .withColumn(IS_FIRST, F.row_number().over(window) == 1)
        .drop("_key", "_key_hash")
    )


def get_first_per_key(
    rows: DataFrame, key: Column, order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order``.

    Spark also applies this limit before the shuffle, so at most one row per key and input
    partition is shuffled, regardless of the number of duplicates.
    """
    return _marked(rows, key, order).filter(IS_FIRST).drop(IS_FIRST)


def mark_first_per_key(
    rows: DataFrame, key: Column, order: Sequence[Column]
) -> DataFrame:
    """Materialize all rows, and set ``is_first`` on exactly one row of each key.

    Unless the measured input fits in one task, only candidate duplicates are ranked. If the
    hottest key's *n* rows might not fit, candidates are first ranked in about sqrt(n) salted
    groups, and the first rows of those groups are then ranked again.
    """
    max_bytes = small_table_bytes(rows.sparkSession)
    columns = [*rows.columns, IS_FIRST]
    row_bytes = estimate_row_bytes(rows.schema)
    materialized_df, size_metrics = materialize_with_metrics(
        rows,
        compact=True,
        rows=F.count("*"),
        bytes=F.zeroifnull(F.sum(row_bytes)),
        widest=F.max(row_bytes),
    )
    if size_metrics["bytes"] <= max_bytes:
        return materialize(_marked(materialized_df, key, order).select(columns))
    hashed_df = _with_hash(materialized_df, key)
    duplicate_hashes_df, hash_metrics = _find_duplicate_hashes(
        hashed_df, size_metrics["rows"]
    )
    max_rows_per_hash = hash_metrics["most"] or 1
    # Derive the salt from the row's file position so it is deterministic across task retries.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted_df = hashed_df.withColumn(
        "_salt", F.pmod(position_hash, F.lit(math.isqrt(max_rows_per_hash)))
    )
    if should_use_bitmap(rows.sparkSession, hash_metrics["hashes"]):
        # Bitmap false positives are harmless, as a unique row always ranks first. A join to
        # remove them would be recomputed by every consumer of the result.
        unique_df, candidates_df = split_by_bitmap(
            salted_df, duplicate_hashes_df, "_hash"
        )
    else:
        unique_df, candidates_df = _split_by_hash(salted_df, duplicate_hashes_df)
    result_dfs = [unique_df.withColumn(IS_FIRST, F.lit(True)).select(columns)]
    if max_rows_per_hash * size_metrics["widest"] > max_bytes:
        partial_df = materialize(
            _marked(candidates_df, key, order, "_salt").select(columns), compact=True
        )
        result_dfs.append(partial_df.filter(~F.col(IS_FIRST)))
        candidates_df = partial_df.filter(IS_FIRST)
    result_dfs.append(
        materialize(_marked(candidates_df, key, order).select(columns), compact=True)
    )
    return union_all(result_dfs)


def find_candidate_duplicates(rows: DataFrame, key: Column) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions."""
    hashed_df, metrics = materialize_with_metrics(
        _with_hash(rows, key), rows=F.count("*")
    )
    duplicate_hashes_df, _ = _find_duplicate_hashes(hashed_df, metrics["rows"])
    _, candidates_df = _split_by_hash(hashed_df, duplicate_hashes_df)
    return candidates_df.select(rows.columns)


def find_candidate_matches(
    rows: DataFrame, other_df: DataFrame, key: Column
) -> DataFrame:
    """Return all rows whose key is in ``other_df``, plus rare false positives from hash collisions.

    Only hashes are materialized. If ``other_df`` is large, the smaller side's hashes prefilter the
    larger side, so shuffle volume scales with the smaller. Neither side should have a hot key.
    """
    hashed_df = _with_hash(rows, key)
    lookup_hashes_df = _with_hash(other_df, key).select("_hash")
    other_count = other_df.count()
    if other_count * _BYTES_PER_HASH > small_table_bytes(rows.sparkSession):
        input_hashes_df = hashed_df.select("_hash")
        smaller_df, larger_df = (
            (input_hashes_df, lookup_hashes_df)
            if rows.count() < other_count
            else (lookup_hashes_df, input_hashes_df)
        )
        _, lookup_hashes_df = split_by_membership(
            larger_df, materialize(smaller_df, compact=True), "_hash"
        )
    _, matched_df = split_by_membership(
        hashed_df, materialize(lookup_hashes_df, compact=True), "_hash"
    )
    return matched_df.select(rows.columns)


def _with_hash(rows: DataFrame, key: Column) -> DataFrame:
    return rows.withColumn(
        "_hash", F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    )


def _find_duplicate_hashes(
    hashed_df: DataFrame, row_count: int
) -> tuple[DataFrame, dict]:
    """Materialize duplicate hashes, reporting their number (``hashes``) and max count (``most``).

    Nearly all hashes are distinct, so a task holds as many as it reads, both before and after the
    shuffle. The task count therefore scales with the row count to avoid spilling.
    """
    num_tasks = math.ceil(row_count / _HASHES_PER_TASK)
    with more_tasks(
        hashed_df.sparkSession, num_tasks, _HASHES_PER_TASK * _SHUFFLED_BYTES_PER_HASH
    ):
        return materialize_with_metrics(
            find_duplicate_keys(hashed_df, "_hash"),
            compact=True,
            most=F.max("count"),
            hashes=F.count("*"),
        )


def _split_by_hash(
    table: DataFrame, duplicate_hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into rows with unique hashes and rows with duplicate hashes.

    If the duplicate hashes are small enough to broadcast, no rows are shuffled. Otherwise the most
    frequent hashes bypass the join to avoid skew.
    """
    if is_small(duplicate_hashes_df):
        broadcast_df = F.broadcast(duplicate_hashes_df)
        return table.join(broadcast_df, "_hash", "left_anti"), table.join(
            broadcast_df, "_hash", "left_semi"
        )
    is_hot_key = among_most_frequent("_hash", duplicate_hashes_df)
    unique_df, candidates_df = split_by_membership(
        table.filter(~is_hot_key), duplicate_hashes_df, "_hash"
    )
    return unique_df, candidates_df.unionByName(table.filter(is_hot_key))


def find_duplicate_keys(rows: DataFrame, *key: Column | str) -> DataFrame:
    """The keys that occur more than once, with their ``count``."""
    return rows.groupBy(*key).count().filter("count > 1")


def count_duplicate_keys(
    rows: DataFrame, key: str, most_rows: int | None = None
) -> int:
    """How many keys occur more than once.

    Distinct hashes prove distinct keys, so of most rows only a short hash is shuffled. The keys
    themselves are compared only where a hash repeats. The rows are counted first, unless
    ``most_rows`` estimates their number, which only decides how many tasks share the work.
    """
    hashed_df = _with_hash(rows.select(key), F.col(key))
    row_count = rows.count() if most_rows is None else most_rows
    with scope(rows.sparkSession):
        duplicate_hashes_df, metrics = _find_duplicate_hashes(hashed_df, row_count)
        if not metrics["hashes"]:
            return 0
        _, candidates_df = _split_by_hash(hashed_df, duplicate_hashes_df)
        return find_duplicate_keys(candidates_df, key).count()


def require_unique(
    rows: DataFrame, key: str, table: str, most_rows: int | None = None
) -> None:
    """Raise :class:`DuplicateKeysError` if the rows destined for ``table`` have duplicate keys."""
    if duplicate_count := count_duplicate_keys(rows, key, most_rows):
        raise DuplicateKeysError(table, duplicate_count)
