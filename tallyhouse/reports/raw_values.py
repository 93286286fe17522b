"""Raw data profiling reports: unparsable values and swapped columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import share, sum_if
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.columns import unpivot, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bronze import read_landing_as_bronze, restore_landing
from tallyhouse.plans.conform import (
    LABEL_COLUMNS,
    BronzeFrames,
    parse_source_values,
    read_bronze,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import SOURCES, Source
from tallyhouse.sources.scratch import materialize


def _shape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")


def profile_unparsable_values(
    bronze_dfs: BronzeFrames, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Count unparsable time, amount and id strings, grouped by shape.

    A shape masks each digit as ``9`` and each word as ``a``, so ``10,469.03`` becomes
    ``99,999.99``. A frequent shape indicates a format that a new parsing rule could recover.
    """

    def extract_unparsable_values(source: Source) -> DataFrame:
        source_df = bronze_dfs[source.name].withColumn(
            "source_system", F.lit(source.name)
        )
        unparsable_cols = {
            name: F.when(parsed_value.isNull(), F.col(name))
            for name, parsed_value in parse_source_values(source_df, source).items()
            if (name, "string") in source_df.dtypes
        }
        return unpivot(
            source_df, unparsable_cols, ("column_name", "text"), "source_system"
        )

    text = F.col("text")
    return (
        union_all(map(extract_unparsable_values, sources))
        .filter(is_non_empty(text))
        .groupBy("source_system", "column_name", _shape(text).alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min(text).alias("example"))
    )


def _value_counts(bronze_dfs: BronzeFrames, *group_cols: str) -> DataFrame:
    """Count occurrences of each trimmed, lowercased value per label column."""
    labels_df = union_all(
        df.withColumn("source_system", F.lit(name)).select(*group_cols, *LABEL_COLUMNS)
        for name, df in bronze_dfs.items()
    )
    normalized_cols = {name: F.lower(F.trim(name)) for name in LABEL_COLUMNS}
    return (
        unpivot(labels_df, normalized_cols, ("column_name", "value"), *group_cols)
        .filter(is_non_empty(F.col("value")))
        .groupBy(*group_cols, "column_name", "value")
        .count()
    )


def match_columns_to_history(
    delivery_dfs: BronzeFrames, history_dfs: BronzeFrames
) -> DataFrame:
    """Match each label column of each delivered file to the most similar historical column.

    Each value counts toward the column where it has historically occurred most often. This
    detects swapped columns by content, even when the header looks correct.
    """
    expected_col = F.max_by("column_name", F.struct("count", "column_name")).alias(
        "home"
    )
    column_lookup_df, delivery_counts_df = run_concurrently(
        next(iter(history_dfs.values())).sparkSession,
        lambda: materialize(
            _value_counts(history_dfs).groupBy("value").agg(expected_col)
        ),
        lambda: materialize(
            _value_counts(delivery_dfs, "source_system", "_source_file")
        ),
    )
    actual_col = F.col("column_name")
    row_count = F.sum("count")
    match_scores = [
        F.struct(
            sum_if(F.col("home") == name, "count"),
            actual_col == name,
            F.lit(name).alias("name"),
        )
        for name in LABEL_COLUMNS
    ]
    return (
        lookup_join(delivery_counts_df, column_lookup_df, "value")
        .groupBy("source_system", F.col("_source_file").alias("file_name"), actual_col)
        .agg(
            row_count.alias("filled_rows"),
            share(sum_if(F.col("home") == actual_col, "count"), row_count).alias(
                "familiar_pct"
            ),
            F.greatest(*match_scores)["name"].alias("looks_like"),
        )
        .withColumn("is_misplaced", F.col("looks_like") != actual_col)
    )


def unreadable_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparsable times, amounts and ids by shape to help prioritize new parsing rules."""
    return profile_unparsable_values(read_bronze(spark, data_dir))


def swapped_column_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new files whose status, card or city column contains another column's values."""
    delivery_dfs = read_landing_as_bronze(spark, restore_landing(spark, data_dir))
    return match_columns_to_history(delivery_dfs, read_bronze(spark, data_dir))
