"""Summary tables updated incrementally from streams. Late-arriving data is never dropped."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.measures import money_sum, money_sum_or_zero, share
from tallyhouse.functions.times import utc_date
from tallyhouse.plans.conform import REJECT_REASONS, BronzeFrames, conform
from tallyhouse.plans.purchases import STAGING, read_staging, parse_staged_date
from tallyhouse.plans.silver import SILVER
from tallyhouse.reports.discounts import BUCKET, discount_bucket
from tallyhouse.session import fewer_partitions
from tallyhouse.settings import DEFAULTS, FAIL, REJECT_ALERT_PERCENT, SUCCESS, Settings
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.loads import replay_bronze, start_silver
from tallyhouse.streaming.micro_batches import Progress, for_each_load
from tallyhouse.streaming.replay import Replay

DAILY_REJECTS = "daily_rejects"
HOURLY_OUTCOMES = "hourly_outcomes"
MONTHLY_REVENUE = "monthly_bucket_revenue"


def _upsert_streaming_totals(
    warehouse: Warehouse,
    table: str,
    totals_df: DataFrame,
    keys: Sequence[str],
    progress: Progress,
) -> StreamingQuery:
    """Upsert a streaming aggregate's updated rows. They are totals, so retries are idempotent."""

    def upsert_batch(updates_df: DataFrame, load: str) -> None:
        warehouse.upsert(table, updates_df, keys, load)

    with fewer_partitions(totals_df.sparkSession, progress.state_partitions):
        return for_each_load(totals_df, upsert_batch, progress, mode="update")


def start_reject_monitor(
    warehouse: Warehouse,
    bronze: BronzeFrames,
    progress: Progress,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Count rows and rejects per source and load date, flagging rates above the alert threshold."""
    row_count = F.count("*")
    reject_count = F.count("reject_reason")
    reason_counts = [
        F.count_if(F.col("reject_reason") == name).alias(name)
        for name in REJECT_REASONS
    ]
    daily_df = (
        conform(bronze, settings)
        .groupBy("source_system", utc_date(F.col("ingested_at")).alias("load_date"))
        .agg(
            row_count.alias("row_count"),
            *reason_counts,
            share(reject_count, row_count).alias("reject_pct"),
            (reject_count * 100 > row_count * REJECT_ALERT_PERCENT).alias("alert"),
        )
    )
    return _upsert_streaming_totals(
        warehouse, DAILY_REJECTS, daily_df, ["source_system", "load_date"], progress
    )


def start_bucket_revenue(
    warehouse: Warehouse, staging: DataFrame, progress: Progress
) -> StreamingQuery:
    """Aggregate a stream of staged purchases by month, category and discount bucket."""
    monthly_df = staging.groupBy(
        F.trunc(parse_staged_date(), "month").alias("month_start"),
        "category",
        discount_bucket(),
    ).agg(
        F.count("*").alias("item_count"),
        money_sum_or_zero("final_price").alias("revenue"),
    )
    keys = ["month_start", "category", BUCKET]
    return _upsert_streaming_totals(
        warehouse, MONTHLY_REVENUE, monthly_df, keys, progress
    )


def add_hourly_outcomes(warehouse: Warehouse, load: str) -> None:
    """Add the rows that a load inserted into silver to the hourly totals, by event time."""
    if warehouse.has_load(HOURLY_OUTCOMES, load):
        return
    keys = ["transaction_date", "hour"]
    count_exprs = {
        "txn_count": F.count("*"),
        "success_count": F.count_if(F.col("status") == SUCCESS),
        "fail_count": F.count_if(F.col("status") == FAIL),
    }
    inserted_df = warehouse.read(SILVER, only=load).dropna(subset=keys)
    updates_df = inserted_df.groupBy(keys).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        money_sum("amount").alias("total_amount"),
    )
    if warehouse.exists(HOURLY_OUTCOMES):
        existing_df = warehouse.read(HOURLY_OUTCOMES).join(
            updates_df, keys, "left_semi"
        )
        updates_df = (
            updates_df.unionByName(existing_df)
            .groupBy(keys)
            .agg(
                *[F.sum(name).alias(name) for name in count_exprs],
                money_sum("total_amount").alias("total_amount"),
            )
        )
    warehouse.upsert(HOURLY_OUTCOMES, updates_df, keys, load)


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sources through the reject monitor and return the final daily counts."""
    warehouse = Warehouse.temporary(spark)
    replay, bronze = replay_bronze(spark, data_dir)
    replay.play(partial(start_reject_monitor, warehouse, bronze))
    return warehouse.read(DAILY_REJECTS)


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sources and return hourly volume and outcomes for deduplicated transactions."""
    warehouse = Warehouse.temporary(spark)
    replay, bronze = replay_bronze(spark, data_dir)
    replay.play(partial(start_silver, warehouse, bronze, then=[add_hourly_outcomes]))
    return warehouse.read(HOURLY_OUTCOMES)


def stream_bucket_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged purchases and return the final monthly revenue table."""
    warehouse = Warehouse.temporary(spark)
    replay = Replay(spark)
    streams = replay.of_tables({STAGING: read_staging(spark, data_dir)})
    replay.play(partial(start_bucket_revenue, warehouse, streams[STAGING]))
    return warehouse.read(MONTHLY_REVENUE)
