"""Build contiguous shards of roughly equal byte size. No Python runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.prefix_sums import (
    add_copy_numbers,
    compute_partition_offsets,
    range_partition_id,
    exclusive_prefix_sum,
    text_size,
)
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import write_parquet
from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def assign_shards(
    docs: DataFrame, num_shards: int, order_by: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot``, the zero-based index in the shard.

    A document's size is its UTF-8 byte length plus a terminator byte. The total byte range of the
    sorted documents is split evenly, and each document goes to the shard containing its midpoint.
    A shard therefore deviates from the target size by less than the largest document, and can be
    empty only if that document exceeds the target. The text column is read twice and shuffled
    once, regardless of ``num_shards``.

    Null or empty text has size 1, and null keys sort first. A hash of id and text breaks ties and
    spreads equal keys across partitions. Duplicate rows each get their own slot; if they would
    skew a partition, an extra pass salts them. Empty input gives empty output. Input columns pass
    through unless overwritten by an output column of the same name.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partition_col, offset_col, row_col, first_row_col = make_temp_column_names(
        docs, "_part", "_base", "_row", "_first"
    )
    hash_col, copy_col = make_temp_column_names(docs, "_tie", "_copy")
    keys = [*dict.fromkeys([order_by, hash_col, "size"])]
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    sized_docs = docs.withColumns(
        {"size": text_size(), hash_col: F.xxhash64("doc_id", "text")}
    )
    sizes, metrics = materialize_with_metrics(
        sized_docs.select(keys), total=F.sum("size")
    )
    sized_docs, sizes = add_copy_numbers(
        sized_docs, sizes, hash_col, copy_col, num_partitions
    )
    sort_cols = [*keys, copy_col]
    partition_id = range_partition_id(sizes, sort_cols, num_partitions)
    offsets = compute_partition_offsets(
        sizes.withColumn(partition_col, partition_id),
        partition_col,
        bytes=F.col("size"),
        rows=F.lit(1),
    )
    offsets = materialize(
        offsets.select(partition_col, F.struct("bytes", "rows").alias(offset_col))
    )
    prefix_sums = {
        "byte_offset": F.col(offset_col)["bytes"]
        + exclusive_prefix_sum("size", sort_cols, [partition_col]),
        row_col: F.col(offset_col)["rows"]
        + exclusive_prefix_sum(F.lit(1), sort_cols, [partition_col]),
    }

    def add_shard_columns(df: DataFrame) -> DataFrame:
        partitioned = df.withColumn(partition_col, partition_id).repartitionById(
            num_partitions, partition_col
        )
        with_offsets = partitioned.join(
            F.broadcast(offsets), partition_col, "left"
        ).withColumns(prefix_sums)
        return with_offsets.withColumn(
            "shard", _shard_id(num_shards, metrics["total"] or 1)
        )

    # Both broadcasts are bounded by configuration: one row per partition, and one per shard.
    shard_starts = materialize(
        add_shard_columns(sizes)
        .groupBy("shard")
        .agg(F.min(row_col).alias(first_row_col))
    )
    sharded = add_shard_columns(sized_docs)
    with_slots = sharded.join(
        F.broadcast(shard_starts), sharded["shard"] == shard_starts["shard"], "left"
    )
    with_slots = with_slots.drop(shard_starts["shard"]).withColumn(
        "slot", F.col(row_col) - F.col(first_row_col)
    )
    return with_slots.drop(
        partition_col, offset_col, hash_col, copy_col, row_col, first_row_col
    )


def _shard_id(num_shards: int, total_bytes: int) -> Column:
    doubled_midpoint = "CAST(2 * byte_offset + size AS DECIMAL(20))"
    return F.expr(
        f"CAST({doubled_midpoint} * {num_shards:d} DIV {2 * total_bytes:d} AS INT)"
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, order_by: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``.

    The rows are already range partitioned, so multiple tasks write each shard without another
    shuffle.
    """
    sharded = assign_shards(docs, num_shards, order_by)
    write_parquet(sharded.sortWithinPartitions("shard", "slot"), folder, ["shard"])
