"""Shared Spark helpers for running Arrow UDFs on text and joining results back to documents."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import chunk_texts
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.operators.joins import lookup_join

_BYTES_PER_BATCH = 2**22


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session config value for jobs run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes for jobs run inside the block.

    Each batch has several off-heap copies, and idle workers retain their peak memory allocation.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BYTES_PER_BATCH
    )


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and ``extra_cols``, a few MB of text at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_args = (
            [column[chunk] for column in columns] for chunk in chunk_texts(columns[0])
        )
        return pa.concat_arrays([func(*args) for args in chunk_args])

    return F.arrow_udf(apply_in_chunks, return_type)("text", *extra_cols)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over record batches that each hold a few megabytes of ``text``."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield func(batch[chunk])

    return df.mapInArrow(apply_in_chunks, schema)


def text_key() -> Column:
    """Return a content hash of ``text``, so duplicates are processed once regardless of id."""
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def with_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left join the documents to a materialized table with one ``finding`` per ``text_key``.

    Return the joined DataFrame and the name of its finding column. That column is null for texts
    without a finding and never overwrites an input column.
    """
    key_col, finding_col = make_temp_column_names(docs, "_text_key", "_finding")
    lookup = findings.select(
        F.col("text_key").alias(key_col), F.col("finding").alias(finding_col)
    )
    return (
        lookup_join(docs.withColumn(key_col, text_key()), lookup, key_col).drop(
            key_col
        ),
        finding_col,
    )
