"""Exact and approximate quantiles of non-negative amounts, per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_running_total
from tallyhouse.sources.scratch import materialize

# Bins are about 0.001 wide on the log scale, so fewer than 38,000 cover all of decimal(18,2).
_BINS_PER_LOG_UNIT = 1024

# A sketch of this size has a rank error below 0.02% with 99% confidence.
_SKETCH_SIZE = 16_384
_PARTITIONS_PER_MERGE = 256


def exact_quantiles(
    rows: DataFrame, group: str, value: str, permilles: Sequence[int]
) -> DataFrame:
    """Return the ``ceil(n * permille / 1000)``-th smallest value per group, without interpolation.

    A histogram locates the bin containing each target rank, and only those bins are sorted. The
    input is read twice, so it should be materialized; groups and values must not be null. Returns
    the group, ``permille``, ``row_count``, the value, and ``rows_above`` (count of greater values).
    """
    binned_df = rows.select(
        group, value, F.floor(F.log1p(value) * _BINS_PER_LOG_UNIT).alias("bin")
    )
    group_window = Window.partitionBy(group)
    target_bins_df = materialize(
        binned_df.groupBy(group, "bin")
        .count()
        .withColumn("row_count", F.sum("count").over(group_window))
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
        )
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .withColumn("place", F.expr("(row_count * permille + 999) div 1000 - before"))
        .filter(F.col("place").between(1, F.col("count")))
        .drop("count")
    )
    value_counts_df = binned_df.groupBy(group, "bin", value).count()
    value_counts_df = value_counts_df.join(target_bins_df, [group, "bin"], "left_semi")
    return (
        with_running_total(
            value_counts_df, "upto", F.col("count"), [value], [group, "bin"]
        )
        .join(target_bins_df, [group, "bin"])
        .filter("upto - count < place AND place <= upto")
        .withColumn("rows_above", F.expr("row_count - before - upto"))
        .select(group, "permille", "row_count", value, "rows_above")
    )


def estimated_quantiles(
    rows: DataFrame, group: str, value: str, permilles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of a bigint column in one pass using KLL sketches.

    Each quantile is a value from the input. Sketches merge in two stages, so a group present in
    every input partition doesn't send all of its sketches to one task. Returns the group,
    ``permille``, ``row_count`` and the value.
    """
    batch_id = F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    probabilities = F.lit([permille / 1000 for permille in permilles])
    quantiles = F.map_from_arrays(
        F.lit(list(permilles)),
        F.kll_sketch_get_quantile_bigint("sketch", probabilities),
    )
    return (
        rows.withColumn("_batch", batch_id)
        .groupBy(group, "_batch")
        .agg(F.kll_sketch_agg_bigint(value, _SKETCH_SIZE).alias("sketch"))
        .groupBy(group)
        .agg(F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"))
        .select(
            group,
            F.kll_sketch_get_n_bigint("sketch").alias("row_count"),
            F.explode(quantiles).alias("permille", value),
        )
    )
