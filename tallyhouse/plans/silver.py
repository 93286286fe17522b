"""Silver layer: full load of a single conformed table with one row per transaction.

No rows are dropped. Each bronze row is routed to exactly one of three tables: ``silver``,
``copies`` (valid duplicates of a higher-ranked row) or ``quarantine`` (invalid, with the reason).
Silver is partitioned by transaction month, with a separate partition for undated rows, so that a
merge reads only the months in its batch.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeysError
from tallyhouse.operators.columns import is_one_of, union_all
from tallyhouse.operators.dedup import IS_FIRST, mark_first_per_key, require_unique
from tallyhouse.operators.joins import small_table_bytes
from tallyhouse.plans.conform import (
    KEY_COLUMN,
    LABEL_COLUMNS,
    MONTH_COLUMN,
    REJECT_REASONS,
    BronzeFrames,
    as_quarantine,
    as_silver,
    conform,
    transaction_key_text,
    is_accepted,
    dedup_order,
    read_bronze,
    read_conformed,
    transaction_key,
)
from tallyhouse.plans.population import check_population
from tallyhouse.plans.synonyms import apply_stored_synonyms
from tallyhouse.session import run_for_each, smaller_splits
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import scratch
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER = "silver"
COPIES = "copies"
QUARANTINE = "quarantine"

# Input split sizes for roughly 800,000 rows, which one task can sort in memory. The first applies
# to rows stored with their key, the second to routed rows, which have no key yet.
KEYED_SPLIT_BYTES = 32 * 1024 * 1024
_ROUTED_SPLIT_BYTES = 8 * 1024 * 1024

_BYTES_PER_ROW = 256
_MAX_SKEWED_MONTHS = 100


class StrictLoadError(DuplicateKeysError):
    """The strict load found duplicate keys and wrote nothing. ``report`` holds per-source counts."""

    def __init__(self, key_count: int, report: DataFrame):
        super().__init__(SILVER, key_count)
        self.report = report


def with_ingestion_time(rows: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Overwrite the delivery time in ``ingested_at`` with this run's timestamp."""
    return rows.withColumn("ingested_at", F.lit(run_time or datetime.now(UTC)))


def route_rows(conformed_df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Flag rows for :func:`is_routed_to` and materialize them for reuse by all three tables."""
    df = conformed_df.withColumn("time", F.when(~is_accepted(), F.col("time")))
    flagged_df = mark_first_per_key(
        df, transaction_key_text(), [is_accepted().desc(), *dedup_order()]
    )
    return with_ingestion_time(
        flagged_df.withColumn("delivered_at", F.col("ingested_at")), run_time
    )


def route_and_validate(
    warehouse: Warehouse,
    conformed_df: DataFrame,
    settings: Settings,
    load: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply stored synonyms, call :func:`route_rows`, and check silver's column population."""
    routed_df = route_rows(apply_stored_synonyms(warehouse, conformed_df), run_time)
    check_population(warehouse, select_routed_rows(routed_df, SILVER), settings, load)
    return routed_df


def is_routed_to(table: str) -> Column:
    """Return a predicate matching the rows routed to ``table``."""
    if table == QUARANTINE:
        return ~is_accepted()
    return is_accepted() & (F.col(IS_FIRST) if table == SILVER else ~F.col(IS_FIRST))


def select_routed_rows(routed_df: DataFrame, table: str) -> DataFrame:
    """Return the rows routed to ``table``, projected to its schema."""
    projections = {SILVER: as_silver, COPIES: as_copies, QUARANTINE: as_quarantine}
    return projections[table](routed_df.filter(is_routed_to(table)))


def as_copies(routed_df: DataFrame) -> DataFrame:
    """Project to the ``copies`` schema, keeping delivery time and ``field`` for later re-ranking."""
    return as_silver(
        routed_df.withColumn("ingested_at", F.col("delivered_at")), "field"
    )


def _find_skewed_months(silver: DataFrame) -> list[int]:
    """Return the months that are too large for one task and hold over 1% of the rows."""
    month_counts = dict(silver.groupBy(MONTH_COLUMN).count().collect())
    max_rows_per_task = small_table_bytes(silver.sparkSession) // _BYTES_PER_ROW
    skew_threshold = max(
        max_rows_per_task, sum(month_counts.values()) // _MAX_SKEWED_MONTHS
    )
    return [
        month for month, row_count in month_counts.items() if row_count > skew_threshold
    ]


@contextmanager
def by_month(
    silver: DataFrame, split_bytes: int = _ROUTED_SPLIT_BYTES
) -> Iterator[DataFrame]:
    """Yield file-backed silver rows, rebalanced and sorted by date, to write inside the context.

    Skewed months need many files anyway, so their rows are written without a shuffle. Only the
    other months are rebalanced, as each would otherwise produce a small file in every task.
    Sorting by label within each day improves compression.
    """
    df = silver.drop(KEY_COLUMN)
    sort_cols = [MONTH_COLUMN, "transaction_date", "source_system", *LABEL_COLUMNS]
    is_skewed = is_one_of(MONTH_COLUMN, _find_skewed_months(df))
    rebalanced_df = df.filter(is_skewed).unionByName(
        df.filter(~is_skewed).hint("rebalance", MONTH_COLUMN)
    )
    with smaller_splits(silver.sparkSession, split_bytes):
        yield rebalanced_df.sortWithinPartitions(sort_cols).select(
            transaction_key(), "*"
        )


def _publish(warehouse: Warehouse, routed_df: DataFrame, settings: Settings) -> None:
    """Replace all three tables atomically and log the per-source row counts observed on write."""
    check_unique_keys = partial(require_unique, key=KEY_COLUMN, table=SILVER)

    def write_table(draft: Warehouse, table: str) -> dict[str, int]:
        outcomes = {table: F.lit(True)}
        if table == QUARANTINE:
            outcomes = {
                reason: F.col("reject_reason") == reason for reason in REJECT_REASONS
            }
        count_exprs = [
            F.count_if((F.col("source_system") == source) & condition).alias(
                f"{source}: {outcome}"
            )
            for source in settings.source_names
            for outcome, condition in outcomes.items()
        ]
        df = select_routed_rows(routed_df, table)
        observation = Observation()
        if table == SILVER:
            with by_month(df) as sorted_df:
                df = sorted_df.observe(observation, *count_exprs)
                draft.replace(
                    SILVER, df, partition_by=MONTH_COLUMN, check=check_unique_keys
                )
        else:
            draft.replace(table, df.observe(observation, *count_exprs))
        return observation.get

    with warehouse.together() as draft:
        table_counts = run_for_each(
            warehouse.spark, partial(write_table, draft), (SILVER, COPIES, QUARANTINE)
        )
    for outcome, row_count in sorted(
        entry for counts in table_counts for entry in counts.items()
    ):
        log.info("%s %d", outcome, row_count)


def load_silver(
    warehouse: Warehouse,
    bronze: BronzeFrames,
    settings: Settings = DEFAULTS,
    run_time: datetime | None = None,
    load: str = "",
) -> None:
    """Rebuild the silver, copies and quarantine tables, and log row counts per source."""
    with scratch.scope(warehouse.spark):
        routed_df = route_and_validate(
            warehouse, conform(bronze, settings), settings, load, run_time
        )
        _publish(warehouse, routed_df, settings)


def build_source_report(
    routed_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows, ids and keys per source, reporting zeros for sources without rows."""
    counts_df = (
        routed_df.groupBy("source_system", "id")
        .agg(
            F.count_if(is_accepted()).alias("clean_rows"),
            F.count_if(~is_accepted()).alias("rejected_rows"),
            F.count_if(is_routed_to(SILVER)).alias("distinct_keys"),
        )
        .withColumn("distinct_ids", F.least("clean_rows", F.lit(1)))
        .drop("id")
    )
    duplicate_counts_df = (
        routed_df.filter(is_routed_to(COPIES))
        .groupBy("source_system")
        .agg(F.count_distinct(transaction_key_text()).alias("duplicate_keys"))
    )
    all_sources_df = routed_df.sparkSession.range(1).select(
        F.explode(F.lit(settings.source_names)).alias("source_system")
    )
    metric_cols = [
        "clean_rows",
        "rejected_rows",
        "distinct_ids",
        "distinct_keys",
        "duplicate_keys",
    ]
    return (
        union_all([counts_df, duplicate_counts_df, all_sources_df])
        .groupBy("source_system")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols])
        .selectExpr(
            "source_system", "clean_rows + rejected_rows AS input_rows", *metric_cols
        )
    )


def load_silver_strict(
    warehouse: Warehouse,
    bronze: BronzeFrames,
    settings: Settings = DEFAULTS,
    run_time: datetime | None = None,
) -> DataFrame:
    """Like :func:`load_silver`, for sources that guarantee unique keys. Return the source report.

    Raises:
        StrictLoadError: If two accepted rows share a key. No table is modified in that case.
    """
    routed_df = route_and_validate(
        warehouse, conform(bronze, settings), settings, "", run_time
    )
    report_df, metrics = materialize_with_metrics(
        build_source_report(routed_df, settings), repeats=F.sum("duplicate_keys")
    )
    if metrics["repeats"]:
        raise StrictLoadError(metrics["repeats"], report_df)
    _publish(warehouse, routed_df, settings)
    return report_df


def create_silver_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Warehouse:
    """Create a temporary warehouse and load silver from the bronze tables in ``data_dir``."""
    warehouse = Warehouse.temporary(spark)
    load_silver(warehouse, read_bronze(spark, data_dir, settings), settings)
    return warehouse


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate, key and union the sources, and return the stored silver table."""
    return (
        create_silver_warehouse(spark, data_dir)
        .read(SILVER)
        .drop("ingested_at", MONTH_COLUMN)
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every invalid row with its reject reason. On its own, this needs no shuffle."""
    warehouse = Warehouse.temporary(spark)
    rejected_df = read_conformed(spark, data_dir).filter(~is_accepted())
    warehouse.replace(QUARANTINE, as_quarantine(with_ingestion_time(rejected_df)))
    return warehouse.read(QUARANTINE).drop("ingested_at", "fees")


def silver_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load, and report per-source counts and whether the load was published."""
    try:
        report_df = load_silver_strict(
            Warehouse.temporary(spark), read_bronze(spark, data_dir)
        )
    except StrictLoadError as error:
        log.error("nothing was published: %s", error)
        return error.report.withColumn("published", F.lit(False))
    return report_df.withColumn("published", F.lit(True))
