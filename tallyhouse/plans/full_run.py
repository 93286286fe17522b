"""End-to-end pipeline from CSV files to marts, as a resumable full run or an incremental load."""

import logging
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyColumnsError
from tallyhouse.functions.measures import money_sum_or_zero
from tallyhouse.functions.numbers import MONEY_TOTAL
from tallyhouse.operators.columns import union_all
from tallyhouse.plans.bronze import (
    bronze_table,
    read_landing_as_bronze,
    restore_landing,
    write_bronze,
    stored_bronze,
)
from tallyhouse.plans.conform import BronzeFrames, conform, read_bronze
from tallyhouse.plans.dimensions import (
    DIM_TIME,
    DIMENSION_OF,
    import_dimensions,
    read_existing_dimensions,
)
from tallyhouse.plans.incremental import (
    NEW_EXPORTS,
    append_to_star,
    merge_batch,
    update_marts,
)
from tallyhouse.plans.marts import MARTS, load_marts
from tallyhouse.plans.population import POPULATION
from tallyhouse.plans.silver import COPIES, QUARANTINE, SILVER, load_silver
from tallyhouse.plans.star import FACT, load_star
from tallyhouse.session import run_concurrently
from tallyhouse.settings import (
    ALL_VALUE_COLUMNS,
    DEFAULTS,
    WITH_FEES,
    Calendar,
    Settings,
)
from tallyhouse.sources import scratch
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "star", "marts")
RUN_LOG = "run_log"

# A directory of CSV files, or bronze DataFrames that were ingested elsewhere.
Landing = str | BronzeFrames


def _ingest_bronze(
    warehouse: Warehouse, landing: Landing, settings: Settings, load: str | None
) -> None:
    with scratch.scope(warehouse.spark):
        if isinstance(landing, str):
            landing = read_landing_as_bronze(warehouse.spark, landing, settings)
        write_bronze(warehouse, landing, settings.sources, load)


def run_warehouse(
    spark: SparkSession,
    landing: Landing,
    warehouse_dir: str,
    run_id: str,
    settings: Settings = WITH_FEES,
    stop_after: str = LAYERS[-1],
) -> Warehouse:
    """Build each layer from the previous layer's tables, up to and including ``stop_after``.

    Completed layers are recorded in ``run_log`` under ``run_id``. Rerunning with the same ID
    skips them; a new ID rebuilds every layer while preserving dimension keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sources = settings.sources

    def build_silver() -> None:
        load_silver(warehouse, stored_bronze(warehouse, sources), settings, load=run_id)

    layer_builders = {
        "bronze": lambda: _ingest_bronze(warehouse, landing, settings, load=None),
        "silver": build_silver,
        "star": lambda: load_star(warehouse, calendar=settings.calendar),
        "marts": lambda: load_marts(warehouse),
    }
    for layer in LAYERS[: LAYERS.index(stop_after) + 1]:
        step_id = f"{run_id}-{layer}"
        if warehouse.has_load(RUN_LOG, step_id):
            log.info("%s is already done", step_id)
            continue
        layer_builders[layer]()
        log_entry = {
            "run": F.lit(run_id),
            "layer": F.lit(layer),
            "finished_at": F.current_timestamp(),
        }
        single_row_df = spark.range(0, 1, numPartitions=1).drop("id")
        warehouse.append(RUN_LOG, single_row_df.withColumns(log_entry), step_id)
    return warehouse


def update_warehouse(
    warehouse: Warehouse,
    landing: Landing,
    load: str,
    settings: Settings = WITH_FEES,
    with_marts: bool = True,
) -> None:
    """Incrementally load new files into bronze, silver, the star schema and the marts.

    Bronze and the three silver tables are committed together, so they reconcile even if a load is
    rejected. Rerunning an interrupted or completed ``load`` is idempotent. A full run reads from
    its own landing directory, so the files must also be added there.
    """
    if not warehouse.has_load(SILVER, load):
        with warehouse.together() as txn:
            _ingest_bronze(txn, landing, settings, load)
            bronze_dfs = stored_bronze(txn, settings.sources, only=load)
            merge_batch(txn, conform(bronze_dfs, settings), load, settings)
    append_to_star(warehouse, load, settings.calendar)
    if with_marts:
        update_marts(warehouse)


def rebuild_gold(warehouse: Warehouse, settings: Settings = WITH_FEES) -> None:
    """Rebuild the star schema and marts after a silver correction, preserving dimension keys."""
    load_star(warehouse, calendar=settings.calendar)
    load_marts(warehouse)


def get_table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table without scanning its data."""
    row_counts = [(table, warehouse.row_count(table)) for table in warehouse.tables()]
    return create_small_table(
        warehouse.spark, row_counts, "table_name string, row_count bigint"
    )


def compute_table_totals(
    warehouse: Warehouse, settings: Settings = WITH_FEES
) -> DataFrame:
    """Compute row counts for all data tables, and total amounts for those that must reconcile.

    ``linked_rows`` is a mart's transaction count, or the number of fact rows with a date key.
    """
    amount_columns = dict.fromkeys([SILVER, COPIES, FACT], "amount")
    amount_columns |= {mart.name: mart.amount_column for mart in MARTS}
    linked_count_exprs = {
        mart.name: F.zeroifnull(F.sum(mart.count_column)) for mart in MARTS
    }
    linked_count_exprs[FACT] = F.count("date_sk")
    table_names = [
        *map(bronze_table, settings.sources),
        QUARANTINE,
        *DIMENSION_OF.values(),
        *amount_columns,
    ]

    def aggregate_table(table: str) -> DataFrame:
        total_amount = (
            money_sum_or_zero(amount_columns[table])
            if table in amount_columns
            else F.lit(None)
        )
        return warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            linked_count_exprs.get(table, F.lit(None))
            .cast("bigint")
            .alias("linked_rows"),
            total_amount.cast(MONEY_TOTAL).alias("total_amount"),
        )

    return union_all(map(aggregate_table, filter(warehouse.exists, table_names)))


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the archived exports, pausing after silver, and return table totals."""
    landing_dir = restore_landing(spark, data_dir)
    warehouse_dir = scratch.new_folder(spark, "warehouse")
    run_warehouse(spark, landing_dir, warehouse_dir, "first", stop_after="silver")
    return compute_table_totals(
        run_warehouse(spark, landing_dir, warehouse_dir, "first")
    ).drop("linked_rows")


def warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table totals after a full and an incremental load, using an auto-extending calendar."""
    settings = replace(WITH_FEES, calendar=Calendar(grows=True))
    warehouse = Warehouse.temporary(spark)
    table_name = F.col("table_name")

    def snapshot_totals(load_no: int) -> DataFrame:
        totals_df = compute_table_totals(warehouse).filter(
            ~table_name.startswith("bronze") & (table_name != DIM_TIME)
        )
        report_df = totals_df.withColumn(
            "total_amount", F.when(table_name != COPIES, F.col("total_amount"))
        )
        return report_df.select(F.lit(load_no).alias("load_no"), "*")

    def run_initial_load() -> DataFrame:
        import_dimensions(warehouse, read_existing_dimensions(spark, data_dir))
        run_warehouse(
            spark, read_bronze(spark, data_dir), warehouse.root, "first", settings
        )
        return snapshot_totals(1)

    initial_totals_df, landing_dir = run_concurrently(
        spark, run_initial_load, lambda: restore_landing(spark, data_dir)
    )
    update_warehouse(warehouse, landing_dir, NEW_EXPORTS, settings)
    return initial_totals_df.unionByName(snapshot_totals(2))


def population_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full and incremental loads with the column population check enforced.

    Each load runs first without the fee column mapping and then with it.
    """
    warehouse = Warehouse.temporary(spark)
    bronze_dfs = read_bronze(spark, data_dir)
    landing_dir = restore_landing(spark, data_dir)
    summary_dfs = []
    for load_no, base_settings in enumerate([DEFAULTS, WITH_FEES] * 2, start=1):
        settings = replace(
            base_settings, population_check="refuse", bind_by_header=True
        )
        load, published = f"load-{load_no}", True
        try:
            if load_no <= 2:
                run_warehouse(
                    spark, bronze_dfs, warehouse.root, load, settings, stop_after="star"
                )
            else:
                update_warehouse(
                    warehouse, landing_dir, load, settings, with_marts=False
                )
        except EmptyColumnsError as error:
            log.error("%s was refused: %s", load, error)
            published = False
        summary_df = _summarize_population_check(warehouse, load, published)
        summary_dfs.append(summary_df.select(F.lit(load_no).alias("load_no"), "*"))
    return union_all(summary_dfs)


def _summarize_population_check(
    warehouse: Warehouse, load: str, published: bool
) -> DataFrame:
    """Summarize a load's input row count, empty columns and resulting fact totals per source."""
    default_rows = [(name, 0, Decimal(0)) for name in DEFAULTS.source_names]
    schema = f"source_system string, fact_rows bigint, fees {MONEY_TOTAL}"
    input_dfs = [create_small_table(warehouse.spark, default_rows, schema)]
    input_dfs.append(warehouse.read(POPULATION).filter(F.col("load") == load))
    if warehouse.exists(FACT):
        input_dfs.append(
            warehouse.read(FACT).selectExpr("source_system", "1L AS fact_rows", "fees")
        )
    flagged_columns = F.collect_set(F.when(F.col("alarm"), F.col("column_name")))
    empty_columns = F.array_join(
        F.array_intersect(F.lit([*ALL_VALUE_COLUMNS]), flagged_columns), ","
    )
    return (
        union_all(input_dfs)
        .groupBy("source_system")
        .agg(
            F.zeroifnull(F.max("row_count")).alias("offered_rows"),
            empty_columns.alias("empty_columns"),
            F.lit(published).alias("published"),
            F.sum("fact_rows").alias("fact_rows"),
            money_sum_or_zero("fees").alias("total_fees"),
        )
    )
