"""Migration reports comparing legacy and current tables: unmatched values, key drift and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import money_sum, money_sum_or_zero, percent
from tallyhouse.functions.text import is_non_empty
from tallyhouse.operators.columns import unpivot, union_all
from tallyhouse.plans import dimensions
from tallyhouse.plans.conform import (
    conform,
    read_bronze,
    read_transactions,
    deduplicate_transactions,
)
from tallyhouse.plans.dimensions import LABEL_DIMENSIONS, MEMBER_COLUMNS, Tables
from tallyhouse.plans.legacy import clean_10k
from tallyhouse.settings import TRX_10K
from tallyhouse.sources.scratch import materialize


def find_unmatched_values(
    silver_df: DataFrame, dim_date_df: DataFrame, dim_tables: Tables
) -> DataFrame:
    """Find silver dates and labels that have no match in the date or label dimensions."""
    value_cols = {"date": F.col("transaction_date").cast("string")}
    value_cols |= {
        dimension.name: F.col(dimension.attribute) for dimension in LABEL_DIMENSIONS
    }
    dates_df = dim_date_df.selectExpr(
        "'date' AS dimension", "string(full_date) AS label"
    )
    members_df = (
        dimensions.union_dimension_members(dim_tables)
        .select(MEMBER_COLUMNS)
        .unionByName(dates_df)
    )
    return (
        unpivot(silver_df, value_cols, MEMBER_COLUMNS, "amount")
        .groupBy(MEMBER_COLUMNS)
        .agg(F.count("*").alias("row_count"), money_sum("amount").alias("total_amount"))
        .join(members_df, MEMBER_COLUMNS, "left_anti")
        .select(
            "dimension",
            F.col("label").alias("orphan_value"),
            F.when(is_non_empty(F.col("label")), "unknown")
            .otherwise("missing")
            .alias("cause"),
            "row_count",
            "total_amount",
        )
    )


def compute_key_drift(silver_df: DataFrame, dim_tables: Tables) -> DataFrame:
    """Return each member's surrogate key after a rebuild, and the label assigned to its old key."""
    rebuilt_df = dimensions.assign_member_ids(
        materialize(dimensions.count_labels(silver_df))
    )
    labels_by_id_df = rebuilt_df.selectExpr(
        "dimension", "member_id AS stored_id", "label AS label_at_stored_id"
    )
    has_drifted = ~F.col("stored_id").eqNullSafe(F.col("rebuilt_id"))
    return (
        dimensions.union_dimension_members(dim_tables)
        .withColumnRenamed("member_id", "stored_id")
        .join(
            rebuilt_df.withColumnRenamed("member_id", "rebuilt_id"),
            MEMBER_COLUMNS,
            "left",
        )
        .join(labels_by_id_df, ["dimension", "stored_id"], "left")
        .select(
            *MEMBER_COLUMNS,
            "stored_id",
            "rebuilt_id",
            "label_at_stored_id",
            has_drifted.alias("drifted"),
            F.zeroifnull(F.when(has_drifted, F.col("label_rows"))).alias(
                "affected_rows"
            ),
        )
    )


def compare_city_totals(legacy_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare row counts and amounts per city between a legacy table and unified silver."""
    amount = F.col("amount")
    is_legacy = F.col("is_legacy")
    finite_amount = F.when(F.abs(amount) < float("inf"), amount)
    combined_df = union_all(
        [
            legacy_df.select(
                "city",
                F.lit(True).alias("is_legacy"),
                finite_amount.alias("float_amount"),
            ),
            silver_df.select("city", F.lit(False).alias("is_legacy"), amount),
        ]
    )
    return combined_df.groupBy("city").agg(
        F.count_if(is_legacy).alias("legacy_rows"),
        F.zeroifnull(F.sum("float_amount")).alias("legacy_amount"),
        F.count_if(~is_legacy).alias("unified_rows"),
        money_sum_or_zero(amount).alias("unified_amount"),
        percent(F.count_if(is_legacy), F.count_if(~is_legacy)).alias("coverage_pct"),
    )


def orphan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that would orphan fact rows if the existing dimensions were not extended."""
    return find_unmatched_values(
        read_transactions(spark, data_dir),
        dimensions.build_date_dimension(spark),
        dimensions.read_existing_dimensions(spark, data_dir),
    )


def dimension_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which surrogate keys a rebuild would change and what they would then reference."""
    return compute_key_drift(
        read_transactions(spark, data_dir),
        dimensions.read_existing_dimensions(spark, data_dir),
    )


def legacy_vs_unified_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-city totals between the single-source legacy pipeline and the unified one."""
    bronze_dfs = read_bronze(spark, data_dir)
    return compare_city_totals(
        clean_10k(bronze_dfs[TRX_10K.name]),
        deduplicate_transactions(conform(bronze_dfs)),
    )
