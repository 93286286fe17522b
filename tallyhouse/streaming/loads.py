"""Streaming loads for the warehouse layers, reusing the batch load code.

A duplicate can arrive arbitrarily late, so no watermark could bound the state of a streaming
deduplication. Instead, each micro-batch is deduplicated by merging it into the silver table.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import money_sum_or_zero
from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import dimensions
from tallyhouse.plans.bronze import (
    LANDED_FILES_TABLE,
    PATH_COLUMN,
    to_bronze,
    read_landing,
    write_bronze,
    stored_bronze,
    with_source_structs,
)
from tallyhouse.plans.conform import MONTH_COLUMN, BronzeFrames, conform, read_bronze
from tallyhouse.plans.full_run import run_warehouse, update_warehouse
from tallyhouse.plans.incremental import append_to_star, merge_batch
from tallyhouse.plans.marts import MARTS
from tallyhouse.plans.silver import COPIES, QUARANTINE, SILVER
from tallyhouse.plans.star import FACT, Star, compute_member_totals
from tallyhouse.settings import DEFAULTS, WITH_FEES, Settings
from tallyhouse.sources.files import stream_reader
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.micro_batches import Progress, for_each_load
from tallyhouse.streaming.replay import Replay

_CUTOVER_TIME = datetime(2025, 12, 1, tzinfo=UTC)


def _for_each_delivery(
    warehouse: Warehouse,
    landing: str,
    handler: Callable[[BronzeFrames, str], None],
    progress: Progress,
    settings: Settings,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of landing files not yet ingested into bronze."""

    def ingest_batch(batch_df: DataFrame, load: str) -> None:
        df = materialize(with_source_structs(batch_df, settings))
        if warehouse.exists(LANDED_FILES_TABLE):
            file_counts_df = materialize(df.groupBy(PATH_COLUMN).count())
            ingested_df = file_counts_df.join(
                warehouse.read(LANDED_FILES_TABLE), PATH_COLUMN, "left_semi"
            )
            joined_df = lookup_join(
                df, materialize(ingested_df), PATH_COLUMN, counts=file_counts_df
            )
            df = joined_df.filter("count IS NULL").drop("count")
        handler(to_bronze(df, landing, settings), load)

    reader_factory = partial(stream_reader, warehouse.spark, progress.max_bytes)
    return for_each_load(
        read_landing(reader_factory, landing, settings), ingest_batch, progress
    )


def start_bronze(
    warehouse: Warehouse,
    landing: str,
    progress: Progress,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append each new CSV file in the landing directory to its bronze table exactly once."""

    def append_batch(bronze: BronzeFrames, load: str) -> None:
        write_bronze(warehouse, bronze, settings.sources, load)

    return _for_each_delivery(warehouse, landing, append_batch, progress, settings)


def start_warehouse(
    warehouse: Warehouse,
    landing: str,
    progress: Progress,
    settings: Settings = WITH_FEES,
) -> StreamingQuery:
    """Load each new CSV file into bronze, silver, the star schema and the marts.

    The warehouse may be empty or built from the same directory; already ingested files are skipped.
    """
    update = partial(update_warehouse, warehouse, settings=settings)
    return _for_each_delivery(warehouse, landing, update, progress, settings)


def start_silver(
    warehouse: Warehouse,
    bronze: BronzeFrames,
    progress: Progress,
    settings: Settings = DEFAULTS,
    then: Sequence[Callable[[Warehouse, str], None]] = (),
) -> StreamingQuery:
    """Merge bronze streams into the silver, duplicates and quarantine tables.

    Each callback in ``then`` receives the load name after the batch is merged into silver, and
    must be idempotent for that load name.
    """

    def process_batch(batch_df: DataFrame, load: str) -> None:
        merge_batch(warehouse, batch_df, load, settings)
        for callback in then:
            callback(warehouse, load)

    return for_each_load(conform(bronze, settings), process_batch, progress)


def start_star(
    warehouse: Warehouse,
    bronze: BronzeFrames,
    progress: Progress,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Stream bronze into silver and the star schema, assigning surrogate keys to new labels."""
    append = partial(append_to_star, calendar=settings.calendar)
    return start_silver(warehouse, bronze, progress, settings, then=[append])


def reconcile_file_counts(
    warehouse: Warehouse, settings: Settings = WITH_FEES
) -> DataFrame:
    """Return each ingested file's row count per layer, plus the transaction count across all marts."""
    bronze_df = union_all(
        df.select(F.lit(name).alias("source_system"), "_source_file")
        for name, df in stored_bronze(warehouse, settings.sources).items()
    )
    tables = {"quarantine": QUARANTINE, "copy": COPIES, "silver": SILVER, "fact": FACT}
    layers = {"bronze": bronze_df} | {
        layer: warehouse.read(table) for layer, table in tables.items()
    }
    all_layers_df = union_all(
        df.select(
            "source_system",
            F.col("_source_file").alias("file_name"),
            F.lit(layer).alias("layer"),
            *(["amount"] if layer == "fact" else []),
        )
        for layer, df in layers.items()
    )
    mart_counts_df = union_all(
        warehouse.read(mart.name).select(F.col(mart.count_column).alias("txns"))
        for mart in MARTS
    )
    file_counts_df = all_layers_df.groupBy("source_system", "file_name").agg(
        *[
            F.count_if(F.col("layer") == layer).alias(f"{layer}_rows")
            for layer in layers
        ],
        money_sum_or_zero("amount").alias("fact_amount"),
    )
    return file_counts_df.withColumn(
        "mart_txns", mart_counts_df.agg(F.zeroifnull(F.sum("txns"))).scalar()
    )


def replay_bronze(spark: SparkSession, data_dir: str) -> tuple[Replay, BronzeFrames]:
    """Set up a replay that streams a data directory's bronze tables in ingestion order."""
    replay = Replay(spark)
    return replay, replay.of_tables(read_bronze(spark, data_dir), order="ingested_at")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived exports in delivery order and count rows and nulls per file."""
    warehouse = Warehouse.temporary(spark)
    replay = Replay(spark)
    landing = replay.of_exports(
        read_table(spark, data_dir, "export_lines"), DEFAULTS.source_names
    )
    replay.play(partial(start_bronze, warehouse, landing))
    file_name = F.col("_source_file").alias("file_name")
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"null_{name}s")
        for name in ("time", "amount", "id")
    ]
    return union_all(
        df.groupBy(F.lit(name).alias("source_system"), file_name).agg(
            F.count("*").alias("row_count"), *null_counts
        )
        for name, df in stored_bronze(warehouse).items()
    )


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sources into silver and return the table, which matches a full batch load."""
    warehouse = Warehouse.temporary(spark)
    replay, bronze = replay_bronze(spark, data_dir)
    replay.play(partial(start_silver, warehouse, bronze))
    return warehouse.read(SILVER).drop("ingested_at", MONTH_COLUMN)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into a star schema seeded with existing dimensions and return fact totals per member."""
    warehouse = Warehouse.temporary(spark)
    existing_dims = dimensions.read_existing_dimensions(spark, data_dir)
    dimensions.import_dimensions(warehouse, existing_dims)
    replay, bronze = replay_bronze(spark, data_dir)
    replay.play(partial(start_star, warehouse, bronze))
    return dimensions.flag_new_members(
        compute_member_totals(Star.stored(warehouse)), existing_dims
    ).select("dimension", "label", "member_id", "is_new", "fact_rows", "total_amount")


def stream_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load the pre-cutover files, stream the rest, and reconcile row counts per file."""
    warehouse = Warehouse.temporary(spark)
    replay = Replay(spark)
    lines_df = read_table(spark, data_dir, "export_lines")
    landing = replay.of_exports(lines_df, DEFAULTS.source_names, since=_CUTOVER_TIME)
    run_warehouse(spark, landing, warehouse.root, "first")
    replay.play(partial(start_warehouse, warehouse, landing))
    return reconcile_file_counts(warehouse)
