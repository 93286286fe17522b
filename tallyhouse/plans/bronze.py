"""Bronze layer: raw exports from each source, typed by the declared schema but not cleaned."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaConflictError
from tallyhouse.functions.text import is_blank_line
from tallyhouse.operators.columns import union_all, with_missing_columns
from tallyhouse.plans.conform import LINEAGE_COLUMNS, BronzeFrames, read_bronze
from tallyhouse.plans.realign import realign_lines
from tallyhouse.session import run_for_each
from tallyhouse.settings import (
    ACCOUNT_COLUMNS,
    DEFAULTS,
    SOURCES,
    TRX_99,
    TRX_EXTRA_10K,
    TRX_SMALL,
    Settings,
    Source,
)
from tallyhouse.sources import csv_exports, scratch
from tallyhouse.sources.files import Reader
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED_FILES_TABLE = "landed_files"
PATH_COLUMN = "_landed_path"

_TEXT_COLUMNS = ["status", "time", "card_type", "city"]


def bronze_table(source: Source) -> str:
    """Return the name of the source's bronze table."""
    return f"bronze_{source.name}"


def read_landing(
    reader_factory: Callable[[], Reader], landing_dir: str, settings: Settings
) -> DataFrame:
    """Read all sources' files into one batch or streaming DataFrame, tagged by ``source_system``."""

    def read_source(source: Source) -> DataFrame:
        if settings.bind_by_header:
            df = csv_exports.read_lines(reader_factory(), landing_dir, source)
        else:
            df = csv_exports.read_exports(reader_factory(), landing_dir, source)
            df = df.select(
                F.struct(*source.columns).alias(source.name), *LINEAGE_COLUMNS
            )
        return df.withColumns(
            {"source_system": F.lit(source.name), PATH_COLUMN: F.col("_source_file")}
        )

    return union_all(map(read_source, settings.sources))


def with_source_structs(landing_df: DataFrame, settings: Settings) -> DataFrame:
    """Add one struct of declared columns per source to a batch from :func:`read_landing`.

    This is a no-op unless ``bind_by_header`` is set, in which case lines must be in read order.
    """
    if not settings.bind_by_header:
        return landing_df
    line_order = F.struct("split_start", F.monotonically_increasing_id().alias("line"))
    numbered_df = landing_df.withColumns(
        {"file_name": F.col(PATH_COLUMN), "line_no": line_order}
    )
    numbered_df = scratch.materialize(numbered_df, compact=True)
    lines_df = realign_lines(numbered_df, settings.sources).filter("NOT is_header")
    lines_df = lines_df.select(
        "source_system", "line_text", *LINEAGE_COLUMNS, PATH_COLUMN
    )
    lines_df = scratch.materialize(lines_df, compact=True)
    source_structs = {
        source.name: F.when(
            F.col("source_system") == source.name, csv_exports.parse_line(source)
        )
        for source in settings.sources
    }
    return (
        lines_df.filter(~is_blank_line(F.col("line_text")))
        .withColumns(source_structs)
        .drop("line_text")
    )


def to_bronze(df: DataFrame, landing_dir: str, settings: Settings) -> BronzeFrames:
    """Restore delivery lineage on :func:`with_source_structs` output and split it by source name."""
    with_lineage_df = csv_exports.restore_delivery_lineage(df, landing_dir)
    return {
        name: with_lineage_df.filter(F.col("source_system") == name).select(
            f"`{name}`.*", *LINEAGE_COLUMNS, PATH_COLUMN
        )
        for name in settings.source_names
    }


def read_landing_as_bronze(
    spark: SparkSession, landing_dir: str, settings: Settings = DEFAULTS
) -> BronzeFrames:
    """Read all sources' files as bronze DataFrames keyed by source name, without writing tables."""
    landing_df = read_landing(lambda: spark.read, landing_dir, settings)
    return to_bronze(with_source_structs(landing_df, settings), landing_dir, settings)


def write_bronze(
    warehouse: Warehouse,
    bronze_dfs: BronzeFrames,
    sources: Sequence[Source],
    load_name: str | None = None,
) -> None:
    """Append to the bronze tables idempotently per ``load_name``, or overwrite them if it is unset.

    Overwrites merge schemas, so tables may gain columns. The input file paths are recorded in
    ``landed_files``.
    """

    def write_table(txn: Warehouse, table: str, df: DataFrame) -> DataFrame:
        if load_name:
            txn.append(table, df, load_name)
        else:
            txn.replace(table, df, schema="merge")
        return txn.read(table, only=load_name).select(PATH_COLUMN)

    with warehouse.together() as txn:

        def write_source(source: Source) -> DataFrame:
            df = with_missing_columns(bronze_dfs[source.name], {PATH_COLUMN: "string"})
            return write_table(txn, bronze_table(source), df)

        paths_df = union_all(run_for_each(warehouse.spark, write_source, sources))
        write_table(txn, LANDED_FILES_TABLE, paths_df.dropna().distinct())


def load_bronze(
    warehouse: Warehouse, landing_dir: str, settings: Settings = DEFAULTS
) -> None:
    """Overwrite each source's bronze table with the files in its landing folder."""
    with scratch.scope(warehouse.spark):
        bronze_dfs = read_landing_as_bronze(warehouse.spark, landing_dir, settings)
        write_bronze(warehouse, bronze_dfs, settings.sources)


def stored_bronze(
    warehouse: Warehouse, sources: Sequence[Source] = SOURCES, only: str | None = None
) -> BronzeFrames:
    """Read the bronze tables, keyed by source name. Set ``only`` to read a single load."""
    return {
        source.name: warehouse.read(bronze_table(source), only) for source in sources
    }


def restore_landing(spark: SparkSession, data_dir: str) -> str:
    """Rebuild a landing folder in scratch space from the ``export_lines`` archived in ``data_dir``."""
    landing_dir = f"{scratch.new_folder(spark, 'exports')}/landing"
    csv_exports.create_landing_folder(
        read_table(spark, data_dir, "export_lines"), landing_dir, SOURCES
    )
    return landing_dir


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV exports into four bronze tables and return their union.

    The types of ``amount`` and ``id`` vary by source, so each gets a numeric and a text column.
    """
    warehouse = Warehouse.temporary(spark)
    load_bronze(warehouse, restore_landing(spark, data_dir))

    def align_schema(source_name: str, df: DataFrame) -> DataFrame:
        rename_map = {
            column: f"{column}_text" if dtype == "string" else f"{column}_number"
            for column, dtype in df.select("amount", "id").dtypes
        }
        return df.withColumnsRenamed(rename_map).withColumn(
            "source_system", F.lit(source_name)
        )

    combined_df = union_all(
        align_schema(*item) for item in stored_bronze(warehouse).items()
    )
    return combined_df.select(
        "source_system",
        F.col("_source_file").alias("file_name"),
        *_TEXT_COLUMNS,
        "amount_number",
        "amount_text",
        "id_number",
        "id_text",
        *ACCOUNT_COLUMNS,
    )


def profile_column_completeness(table: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, total row count and non-null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_rows"),
        )
        for position, name in enumerate(table.columns, start=1)
    ]
    return table.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))


def overwrite_sequentially(
    warehouse: Warehouse, table: str, loads: Sequence[DataFrame]
) -> DataFrame:
    """Overwrite a table with each load in turn, merging schemas, and profile its columns after each.

    A load that changes the type of an existing column is rejected, and the remaining loads still run.
    """
    profiles = []
    for load_no, df in enumerate(loads, start=1):
        applied = True
        try:
            warehouse.replace(table, df, schema="merge")
        except SchemaConflictError as conflict:
            log.warning("load %d refused: %s", load_no, conflict)
            applied = False
        status_columns = {"load_no": F.lit(load_no), "applied": F.lit(applied)}
        profiles.append(
            profile_column_completeness(warehouse.read(table)).withColumns(
                status_columns
            )
        )
    return union_all(profiles).select(
        "load_no", "column_name", "column_no", "applied", "row_count", "filled_rows"
    )


def bronze_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a table's schema evolution across a narrow, a wide, a narrow and a conflicting load."""
    table_names = [TRX_SMALL.name, TRX_EXTRA_10K.name, TRX_SMALL.name, TRX_99.name]
    tables = read_tables(spark, data_dir, table_names)
    return overwrite_sequentially(
        Warehouse.temporary(spark), "bronze", [tables[name] for name in table_names]
    )


def bronze_preview(
    spark: SparkSession, data_dir: str, rows_per_source: int = 8
) -> DataFrame:
    """Return a few raw rows from each source for a spot check after a load."""
    return union_all(
        df.limit(rows_per_source).select(
            F.lit(name).alias("source_system"), *_TEXT_COLUMNS, "_source_file"
        )
        for name, df in read_bronze(spark, data_dir).items()
    )
