"""Distributed prefix sums over data too large for one task, using only built-in expressions.

Rows are range partitioned by sort key. Only the partition totals are combined, giving each
partition its starting offset; each partition then computes its own running sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.operators.columns import is_one_of
from tallyhouse.sources.scratch import materialize


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus one terminator byte."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def add_copy_numbers(
    rows: DataFrame, sizes: DataFrame, hash_col: str, copy_col: str, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Salt ``rows`` and their materialized ``sizes`` so duplicates can span range partitions.

    Rows get a unique number in ``copy_col`` only if they share a ``hash_col`` value and together
    exceed one partition's share of rows or bytes; all others get 0. Fewer than
    ``2 * num_partitions`` hashes can be this skewed, so they are safe to collect. The salted rows
    are materialized to keep their numbers stable across task retries.
    """
    share = F.greatest(
        F.col("rows") / sizes.agg(F.count("*")).scalar(),
        F.col("bytes") / sizes.agg(F.sum("size")).scalar(),
    )
    groups = sizes.groupBy(hash_col).agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    skewed_groups = (
        groups.filter((F.col("rows") > 1) & (share * num_partitions > 1))
        .select(hash_col)
        .collect()
    )
    rows, sizes = (
        df.withColumn(copy_col, F.lit(0).cast("long")) for df in (rows, sizes)
    )
    if not skewed_groups:
        return rows, sizes
    is_skewed = is_one_of(hash_col, [group[hash_col] for group in skewed_groups])
    salted = materialize(
        rows.filter(is_skewed).withColumn(copy_col, F.monotonically_increasing_id())
    )
    return (
        rows.filter(~is_skewed).union(salted),
        sizes.filter(~is_skewed).union(salted.select(sizes.columns)),
    )


def range_partition_id(
    sizes: DataFrame, order_by: Sequence[str], num_partitions: int
) -> Column:
    """Return each row's range partition id under ``order_by``, with nulls first.

    ``sizes`` is a materialized table of the sort columns and each row's ``size``. No partition
    gets much more than twice its share of the row count or total size. The bounds are sampled once
    and embedded as literals, so assignments are stable across later jobs and task retries.
    """
    key = F.struct(*order_by)
    extra_weight = F.floor(F.col("size") / sizes.agg(F.avg("size")).scalar())
    weighted = sizes.select(key.alias("key"), extra_weight.alias("extra_weight"))
    keys = weighted.select(
        "key", F.explode(F.sequence(F.lit(0), "extra_weight"))
    ).select("key")
    partitions = keys.repartitionByRange(num_partitions, "key").groupBy(
        F.spark_partition_id()
    )
    json_bounds = [
        bound for _, bound in sorted(partitions.agg(F.to_json(F.max("key"))).collect())
    ][:-1]
    bounds = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), ArrayType(keys.schema["key"].dataType)
    )
    steps = F.lit([2**power for power in range(len(json_bounds).bit_length(), -1, -1)])

    def bisect(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) < key, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), bisect)


def exclusive_prefix_sum(
    weight: Column | str, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> Column:
    """Sum ``weight`` over all preceding rows in the group. Each group runs in a single task."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def compute_partition_offsets(
    rows: DataFrame,
    /,
    partition_col: str,
    group_by: Sequence[str] = (),
    **weights: Column,
) -> DataFrame:
    """Return one row per group and partition, summing each weight over its preceding partitions."""
    offsets = [
        exclusive_prefix_sum(F.sum(weight), [partition_col], group_by).alias(name)
        for name, weight in weights.items()
    ]
    return rows.groupBy(*group_by, partition_col).agg(*offsets)
