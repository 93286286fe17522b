"""Running totals, row numbers and ranks over windows that may be too large for one task.

Materialized tables that are known to be small use a regular window function instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.columns import unpivot
from tallyhouse.operators.joins import is_small, lookup_join
from tallyhouse.sources.scratch import materialize


def _cumulative_window(
    partition_by: Sequence[str], order: Sequence[Column | str], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value``, including the current row, per ``within`` group.

    Rows are range-partitioned, and each partition is summed independently and offset by the total
    of the preceding ones. The partitions are materialized because Spark samples range boundaries
    randomly and both reads must agree. ``order`` must have no ties, and the group columns no nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*within, "_range"]
    preceding_total = F.sum(F.sum(value)).over(
        _cumulative_window(within, ["_range"], last=-1)
    )
    offsets_df = partitioned_df.groupBy(range_keys).agg(
        F.zeroifnull(preceding_total).alias("_offset")
    )
    total = F.col("_offset") + F.sum(value).over(_cumulative_window(range_keys, order))
    return partitioned_df.join(offsets_df, range_keys).select(
        *df.columns, total.alias(output_col)
    )


def with_row_number(
    table: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of a materialized table from 1, without gaps, in each ``within`` group."""
    if is_small(table):
        return table.withColumn(
            output_col, F.count("*").over(_cumulative_window(within, order))
        )
    return with_running_total(table, output_col, F.lit(1), order, within)


def with_ranks(df: DataFrame, **measures: Column) -> DataFrame:
    """Add one rank per measure: 1 plus the number of rows with a higher value.

    For large tables only the distinct values are sorted, so a heavily repeated value adds no
    sorting cost. Measures are compared as doubles and must not be null.
    """
    values = {name: measure.cast("double") for name, measure in measures.items()}
    ranked_df = materialize(df)
    if is_small(ranked_df):
        return ranked_df.withColumns(
            {
                name: F.rank().over(Window.orderBy(value.desc()))
                for name, value in values.items()
            }
        )
    counts_df = (
        unpivot(ranked_df, values, ("_measure", "_value"))
        .groupBy("_measure", "_value")
        .count()
    )
    cumulative_df = materialize(
        with_running_total(
            counts_df, "at_least", F.col("count"), [F.desc("_value")], ["_measure"]
        )
    )
    rank = (F.col("at_least") - F.col("count") + 1).cast("int")
    for name, value in values.items():
        lookup_df = cumulative_df.filter(F.col("_measure") == name).select(
            "_value", rank.alias(name)
        )
        ranked_df = lookup_join(
            ranked_df.withColumn("_value", value), lookup_df, "_value"
        )
    return ranked_df.select(*df.columns, *measures)
