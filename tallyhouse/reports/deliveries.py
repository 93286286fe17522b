"""Source data quality reports: malformed files, empty columns, and invalid, late or missing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import share
from tallyhouse.functions.text import is_blank_line
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.columns import first_match, union_all
from tallyhouse.plans.conform import (
    TIME_PART_COLUMNS,
    BronzeFrames,
    is_accepted,
    read_bronze,
    read_conformed,
    build_silver_rows,
)
from tallyhouse.plans.dimensions import build_date_dimension
from tallyhouse.plans.population import compute_population_rates
from tallyhouse.settings import (
    ACCOUNT_COLUMNS,
    SOURCES,
    TRX_EXTRA_10K,
    Settings,
    Source,
)
from tallyhouse.sources.csv_exports import (
    normalize_header_fields,
    declared_columns,
    split_fields,
)
from tallyhouse.sources.tables import read_table

_BASELINE_DAYS = 28

# Four standard deviations: the square root of a Poisson count has a standard deviation of about 0.5.
_SIGNIFICANCE_THRESHOLD = 2


def _missing_names(expected: Column, actual: Column) -> Column:
    return F.array_join(
        F.filter(expected, lambda name: ~F.array_contains(actual, name)), ","
    )


def audit_files(lines: DataFrame, sources: Sequence[Source] = SOURCES) -> DataFrame:
    """Compare each archived CSV file's header and field counts with its source's schema.

    All lines are counted in one pass. The header is only known after aggregation, so it is
    subtracted from the counts afterwards.
    """
    expected_columns = declared_columns(sources)
    text = F.col("line_text")
    field_count_diff = F.col("surplus")
    field_count = F.when(~is_blank_line(text), F.size(split_fields(text)))
    file_stats = (
        lines.filter(F.col("source_system").isin([source.name for source in sources]))
        .withColumn("surplus", field_count - F.size(expected_columns))
        .groupBy("source_system", "file_name")
        .agg(
            F.min(
                F.when(
                    field_count_diff.isNotNull(),
                    F.struct("line_no", text, field_count_diff),
                )
            ).alias("header"),
            F.count_if(field_count_diff.isNull()).alias("blank_lines"),
            F.count(field_count_diff).alias("filled"),
            F.count_if(field_count_diff < 0).alias("short"),
            F.count_if(field_count_diff > 0).alias("long"),
        )
    )
    header_columns = normalize_header_fields(
        F.coalesce(split_fields(F.col("header.line_text")), F.array())
    )
    return file_stats.select(
        "source_system",
        "file_name",
        (header_columns == expected_columns).alias("header_matches"),
        _missing_names(header_columns, expected_columns).alias("unknown_columns"),
        _missing_names(expected_columns, header_columns).alias("missing_columns"),
        "blank_lines",
        F.expr("filled - if(header IS NOT NULL, 1, 0) AS data_lines"),
        F.expr("short - if(header.surplus < 0, 1, 0) AS short_lines"),
        F.expr("long - if(header.surplus > 0, 1, 0) AS long_lines"),
    )


def count_outcomes(conformed: DataFrame) -> DataFrame:
    """Count each source's rows by outcome: 'accepted' or the first failed validation rule."""
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
    row_count = F.count("*")
    return conformed.groupBy("source_system", outcome).agg(
        row_count.alias("row_count"),
        share(
            row_count, F.sum(row_count).over(Window.partitionBy("source_system"))
        ).alias("share_pct"),
    )


def profile_fee_candidates(accepted: DataFrame) -> DataFrame:
    """Profile each numeric account column against the amount, per source that populates it.

    A fee is usually positive, is a small fraction of the amount, and correlates with it. Values are
    compared on a log scale so that outliers don't dominate the result.
    """
    numeric_columns = [
        name for name, data_type in ACCOUNT_COLUMNS.items() if data_type != "string"
    ]
    log_values = (
        accepted.filter("amount <> 0")
        .unpivot(["source_system", "amount"], numeric_columns, "column_name", "value")
        .dropna(subset="value")
        .withColumn("y", F.log("value"))
        .withColumn("x", F.when(F.isnotnull("y"), F.log(F.abs("amount"))))
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    is_likely_fee = F.expr(
        "positive_pct > 50 AND typical_pct_of_amount < 10 AND correlation > 0.5"
    )
    return (
        log_values.groupBy("source_system", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            share(F.count("y"), F.count("*")).alias("positive_pct"),
            F.expr("100 * exp(avg(y - x)) AS typical_pct_of_amount"),
            correlation.alias("correlation"),
        )
        .withColumn("looks_like_fee", F.coalesce(is_likely_fee, F.lit(False)))
    )


def compare_weekend_flags(silver: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare the source-provided weekend flag with the date dimension, per day of the week."""
    calendar = dim_date.selectExpr(
        "full_date AS transaction_date", "day_name", "is_weekend AS calendar_weekend"
    )
    source_flag = F.col("is_weekend")
    mismatch_count = F.count_if(source_flag != F.col("calendar_weekend"))
    return (
        silver.join(F.broadcast(calendar), "transaction_date")
        .groupBy("day_name", "calendar_weekend")
        .agg(
            F.count_if(source_flag).alias("flagged_true"),
            F.count_if(~source_flag).alias("flagged_false"),
            F.count_if(source_flag.isNull()).alias("flag_missing"),
            share(mismatch_count, F.count(source_flag)).alias("mismatch_pct"),
        )
    )


def compute_arrival_lags(conformed: DataFrame) -> DataFrame:
    """Count accepted rows by source and ingestion lag in days, with a cumulative percentage."""
    lag = F.datediff(utc_date(F.col("ingested_at")), "transaction_date").alias(
        "lag_days"
    )
    source_window = Window.partitionBy("source_system")
    row_count = F.sum("row_count")
    cumulative_pct = share(
        row_count.over(source_window.orderBy("lag_days")), row_count.over(source_window)
    )
    return (
        conformed.filter(is_accepted() & F.isnotnull("transaction_date"))
        .groupBy("source_system", lag)
        .agg(F.count("*").alias("row_count"))
        .withColumn("cumulative_pct", cumulative_pct)
    )


def monitor_daily_volumes(bronze: BronzeFrames) -> DataFrame:
    """Flag anomalies in each source's daily row count against its previous 28 load days' median.

    Days without data are included, up to the latest load date of any source. They are excluded
    from the median so that a long outage doesn't become the baseline.
    """
    daily_counts = union_all(
        df.groupBy(utc_date(F.col("ingested_at")).alias("delivery"))
        .count()
        .withColumn("source_system", F.lit(name))
        for name, df in bronze.items()
    )
    last_load_date = daily_counts.agg(F.max("delivery")).scalar()
    source_window = Window.partitionBy("source_system").orderBy("delivery")
    median = F.percentile("count", 0.5)
    with_baselines = daily_counts.withColumns(
        {
            "until": F.coalesce(
                F.lead("delivery").over(source_window) - 1, last_load_date
            ),
            "before": median.over(source_window.rowsBetween(-_BASELINE_DAYS, -1)),
            "after": median.over(source_window.rowsBetween(1 - _BASELINE_DAYS, 0)),
        }
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    alert = first_match(
        {
            "missing": row_count == 0,
            "low": row_count < baseline / 2,
            "high": row_count > baseline * 2,
        }
    )
    return (
        with_baselines.withColumn(
            "load_date", F.explode(F.sequence("delivery", "until"))
        )
        .selectExpr(
            "source_system",
            "load_date",
            "if(load_date = delivery, count, 0) AS row_count",
            "if(load_date = delivery, before, after) AS usual_rows",
        )
        .withColumn(
            "alert",
            F.when(
                F.abs(F.sqrt(row_count) - F.sqrt(baseline)) > _SIGNIFICANCE_THRESHOLD,
                alert,
            ),
        )
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renamed, reordered or added columns and malformed lines that loading would hide."""
    return audit_files(read_table(spark, data_dir, "export_lines"))


def flag_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's typed id, time and amount, with its first failed validation rule."""
    return read_conformed(spark, data_dir).select(
        "source_system", "id", *TIME_PART_COLUMNS, "amount", "reject_reason"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's input with its accepted rows and its rejected rows per reason."""
    return count_outcomes(read_conformed(spark, data_dir))


def column_population_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report population rates to detect silver columns that a source should fill but never does."""
    return compute_population_rates(build_silver_rows(read_conformed(spark, data_dir)))


def fee_column_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values to check whether the column named ``field`` is the missing fee column."""
    conformed = read_conformed(spark, data_dir, Settings(sources=(TRX_EXTRA_10K,)))
    return profile_fee_candidates(conformed.filter(is_accepted()))


def weekend_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the weekend flag against the date dimension for the only source that provides it."""
    conformed = read_conformed(spark, data_dir, Settings(sources=(TRX_EXTRA_10K,)))
    return compare_weekend_flags(
        build_silver_rows(conformed), build_date_dimension(spark)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data per source, to size the lookback window for incremental loads."""
    return compute_arrival_lags(read_conformed(spark, data_dir))


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a source's volume was zero, abnormally low or abnormally high."""
    return monitor_daily_volumes(read_bronze(spark, data_dir))
