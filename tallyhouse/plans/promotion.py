"""Store label suggestions, promote the approved ones to cleaning rules, and reload the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans import dimensions
from tallyhouse.plans.conform import BronzeFrames, read_bronze
from tallyhouse.plans.dimensions import (
    ATTRIBUTE_LABEL_COLUMNS,
    map_dimension_to_attribute,
)
from tallyhouse.plans.marts import load_marts
from tallyhouse.plans.silver import SILVER, load_silver
from tallyhouse.plans.star import (
    Star,
    load_star,
    compute_member_totals,
    create_warehouse_for_star,
)
from tallyhouse.plans.synonyms import SYNONYMS, add_synonyms
from tallyhouse.reports.labels import (
    TYPO_RATIO,
    rank_labels_by_frequency,
    suggest_merges,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import DEFAULTS, Settings
from tallyhouse.sources import scratch
from tallyhouse.sources.warehouse import Warehouse

SUGGESTIONS = "label_suggestions"


def store_suggestions(
    warehouse: Warehouse,
    trusted: DataFrame | None = None,
    approvals: DataFrame | None = None,
) -> None:
    """Write merge suggestions for the labels in silver, each with an ``approved`` flag.

    Both optional tables have ``attribute`` and ``label``. Manual ``approvals`` override all rules.
    Without them, a suggestion is approved if its edit distance is at most 1, it is at least
    ``TYPO_RATIO`` times as frequent as the original, and it would not replace a ``trusted`` label.
    """
    with scratch.scope(warehouse.spark):
        suggestions = scratch.materialize(
            suggest_merges(rank_labels_by_frequency(warehouse.read(SILVER)))
        )
        if approvals is None:
            approvals = suggestions.filter(
                f"distance <= 1 AND suggested_rows >= {TYPO_RATIO} * label_rows"
            )
            if trusted is not None:
                approvals = approvals.join(
                    trusted, ATTRIBUTE_LABEL_COLUMNS, "left_anti"
                )
        approved = approvals.select(
            *ATTRIBUTE_LABEL_COLUMNS, F.lit(True).alias("approved")
        ).distinct()
        flagged = suggestions.join(approved, ATTRIBUTE_LABEL_COLUMNS, "left").fillna(
            {"approved": False}
        )
        warehouse.replace(SUGGESTIONS, flagged)


def promote_approved(
    warehouse: Warehouse, bronze: BronzeFrames, settings: Settings = DEFAULTS
) -> None:
    """Promote approved suggestions to synonyms, and rebuild silver, the fact table and the marts.

    All tables commit atomically, and only if the star schema passes validation. Rows that become
    identical are treated as duplicates. Dimension members keep their surrogate keys, and later
    loads also apply the synonyms. Promotion is idempotent.
    """
    approved = warehouse.read(SUGGESTIONS).filter("approved")
    with scratch.scope(warehouse.spark), warehouse.together() as txn:
        add_synonyms(txn, approved.withColumnRenamed("suggested_label", "final_label"))
        load_silver(txn, bronze, settings)
        load_star(txn, calendar=settings.calendar)
        load_marts(txn)


def summarize_relabelling(before: Star, after: Star, synonyms: DataFrame) -> DataFrame:
    """Return each previously used label with its final label and key, and before/after row counts."""
    old_totals = scratch.materialize(
        map_dimension_to_attribute(compute_member_totals(before)).filter(
            "fact_rows > 0"
        )
    )
    new_totals = map_dimension_to_attribute(compute_member_totals(after)).selectExpr(
        *ATTRIBUTE_LABEL_COLUMNS,
        "fact_rows AS rows_after",
        "total_amount AS amount_after",
    )
    key_lookup = old_totals.selectExpr(
        "struct(attribute, label) AS final", "member_id AS final_member_id"
    )
    join_key = F.expr("struct(attribute, coalesce(final_label, label) AS label)")
    mapped = old_totals.join(synonyms, ATTRIBUTE_LABEL_COLUMNS, "left").withColumn(
        "final", join_key
    )
    with_final_keys = lookup_join(mapped, key_lookup, "final")
    return with_final_keys.join(new_totals, ATTRIBUTE_LABEL_COLUMNS).selectExpr(
        *ATTRIBUTE_LABEL_COLUMNS,
        "final.label AS final_label",
        "final_member_id",
        "fact_rows AS rows_before",
        "rows_after",
        "amount_after",
    )


def label_rule_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote auto-approved suggestions to synonyms, reload, and summarize the label changes."""
    warehouse = create_warehouse_for_star(spark, data_dir, earlier_keys=True)
    trusted = map_dimension_to_attribute(
        dimensions.union_dimension_members(
            dimensions.read_existing_dimensions(spark, data_dir)
        )
    )
    run_concurrently(
        spark,
        lambda: load_star(warehouse),
        lambda: store_suggestions(warehouse, trusted),
    )
    before = Star.stored(warehouse)
    promote_approved(warehouse, read_bronze(spark, data_dir))
    return summarize_relabelling(
        before, Star.stored(warehouse), warehouse.read(SYNONYMS)
    )
