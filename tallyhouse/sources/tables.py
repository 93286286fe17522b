"""Input tables, each stored as a Parquet file or folder under a data directory."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import union_all
from tallyhouse.session import run_for_each


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, listing their files concurrently."""
    return dict(
        zip(names, run_for_each(spark, partial(read_table, spark, data_dir), names))
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single action."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as model weights, without Python workers."""
    column_names = StructType.fromDDL(schema).names
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pyarrow.table(columns), schema).coalesce(1)
