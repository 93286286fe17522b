"""Registry of standalone jobs that run on a data directory, grouped by topic.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables use a temporary warehouse, so they can be run without modifying a real one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import demand, entry_errors, failure_rates, failure_risk
from tallyhouse.plans import (
    bronze,
    dimensions,
    full_run,
    incremental,
    legacy,
    marts,
    promotion,
    purchases,
    realign,
    reprocessing,
    silver,
    star,
    withdrawal,
)
from tallyhouse.reports import (
    amounts,
    baskets,
    confounders,
    deliveries,
    discounts,
    identity,
    labels,
    links,
    migration,
    purchase_audits,
    raw_values,
    transactions,
)
from tallyhouse.streaming import loads, totals

Job = Callable[[SparkSession, str], DataFrame]

TOPICS: dict[str, list[Job]] = {
    "Bronze and silver": [
        bronze.bronze_ingest,
        bronze.bronze_schema_merge,
        bronze.bronze_preview,
        silver.silver_transactions,
        silver.silver_quarantine,
        silver.silver_strict_gate,
    ],
    "Star and marts": [
        dimensions.dim_date,
        dimensions.dim_time,
        dimensions.dim_upsert,
        star.gold_star,
        star.gold_star_rebuild,
        star.gold_validation,
        star.fact_hashed_keys,
        star.calendar_extension,
        links.star_link_audit,
        marts.marts_publish,
        marts.mart_daily_city_card,
        marts.mart_hourly_volume,
        marts.mart_success_fail_by_city_card,
        marts.mart_weekend_vs_weekday,
        marts.mart_top_cities,
        full_run.warehouse_end_to_end,
    ],
    "Updates and repairs": [
        incremental.silver_incremental_merge,
        incremental.gold_incremental_load,
        incremental.mart_daily_refresh,
        full_run.warehouse_update,
        full_run.population_gated_load,
        promotion.label_rule_promotion,
        reprocessing.silver_rule_backfill,
        reprocessing.quarantine_replay,
        withdrawal.delivery_withdrawal,
        realign.csv_realignment,
    ],
    "Streams": [
        loads.stream_bronze_ingest,
        loads.stream_silver,
        loads.stream_star_load,
        loads.stream_warehouse,
        totals.stream_reject_monitor,
        totals.stream_hourly_outcomes,
        totals.stream_bucket_revenue,
    ],
    "Transaction reports": [
        transactions.city_amount_and_debt,
        transactions.card_amount_and_debt,
        transactions.amount_by_status,
        transactions.city_status_debt,
        transactions.debtors_by_city,
        transactions.status_extracts,
        transactions.star_top_segments,
        transactions.period_rollup,
        labels.top_cities_without_typos,
    ],
    "Data quality": [
        deliveries.csv_file_audit,
        raw_values.swapped_column_detection,
        raw_values.unreadable_value_shapes,
        deliveries.flag_rejects,
        deliveries.reject_reason_counts,
        deliveries.column_population_rates,
        deliveries.fee_column_evidence,
        deliveries.weekend_flag_audit,
        deliveries.late_arrival_profile,
        deliveries.delivery_volume_alerts,
        identity.duplicate_keys,
        identity.id_reuse_profile,
        identity.cross_source_duplicates,
        identity.key_collision_estimate,
        identity.approx_key_cardinality,
        identity.approx_frequent_ids,
        labels.normalize_labels,
        labels.unknown_cities,
        labels.label_merge_suggestions,
        labels.label_clusters,
        amounts.amount_ceiling_from_data,
        amounts.amount_ceiling_clipped,
        amounts.approx_amount_percentiles,
        amounts.sentinel_amounts,
    ],
    "Purchases and discounts": [
        purchases.date_format_profile,
        purchases.parse_date_single,
        purchases.ecom_reload,
        purchases.retype_date_column,
        purchases.earliest_purchases,
        purchase_audits.date_misparse_impact,
        purchase_audits.final_price_audit,
        discounts.discount_study,
        discounts.discount_lift,
        discounts.discount_lift_decomposition,
        discounts.revenue_contribution,
        discounts.revenue_by_category_payment,
        discounts.bucket_revenue,
        discounts.bucket_list_price,
        discounts.bucket_category_share,
        discounts.bucket_fix_impact,
        discounts.discount_by_product_speed,
        confounders.discount_balance_tests,
        confounders.discount_lift_intervals,
        baskets.discount_basket_value,
        baskets.discount_buyer_retention,
    ],
    "Models": [
        failure_risk.failure_risk_model,
        failure_rates.city_failure_outliers,
        entry_errors.amount_entry_error_model,
        demand.discount_demand_model,
        demand.discount_causal_effect,
    ],
    "The first version, and moving off it": [
        legacy.legacy_silver_10k,
        legacy.legacy_silver_99,
        legacy.legacy_silver_extra,
        legacy.legacy_silver_small,
        legacy.legacy_reject_log,
        legacy.legacy_fact_row_keyed,
        migration.legacy_vs_unified_totals,
        migration.dimension_key_drift,
        migration.orphan_values,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
