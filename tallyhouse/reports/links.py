"""Referential integrity checks that catch incorrect foreign keys, which null key counts miss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.measures import sum_if
from tallyhouse.operators.columns import first_match, union_all
from tallyhouse.plans.conform import KEY_COLUMN
from tallyhouse.plans.dimensions import (
    DIM_DATE,
    DIM_TIME,
    DIMENSION_OF,
    LABEL_DIMENSIONS,
)
from tallyhouse.plans.silver import SILVER
from tallyhouse.plans.star import Star, load_star, create_warehouse_for_star

# Each dimension's natural key, as (expression over silver, expression over the dimension table).
_NATURAL_KEYS = {
    DIM_DATE: ("transaction_date", "full_date"),
    DIM_TIME: ("hour * 60 + minute", "hour * 60 + minute"),
    **{dim.table: (dim.attribute, dim.label) for dim in LABEL_DIMENSIONS},
}


def _compute_fingerprints(
    df: DataFrame, group_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute a row count and checksum for each dimension and value of its grouping expression."""
    projected = df.select(
        KEY_COLUMN, "amount", *[expr.alias(name) for name, expr in group_exprs.items()]
    )
    checksum = F.bit_xor(F.xxhash64(KEY_COLUMN, "amount")).alias("checksum")
    fingerprints = projected.groupingSets(
        [[name] for name in group_exprs], *group_exprs
    ).agg(
        first_match({name: F.grouping(name) == 0 for name in group_exprs}).alias(
            "dimension"
        ),
        F.struct(F.count("*").alias("rows"), checksum).alias("fingerprint"),
    )
    group_value = F.coalesce(*[F.col(name).cast("string") for name in group_exprs])
    return fingerprints.select("dimension", group_value, "fingerprint")


def audit_links(silver: DataFrame, star: Star) -> DataFrame:
    """Check, per dimension, that each member has the same transactions in the fact table and silver.

    This detects orphaned foreign keys and keys that now reference a different member, such as after
    surrogate keys are reassigned. Both tables are aggregated to one fingerprint per member, which
    avoids a row-level join.
    """
    members = union_all(
        star.tables[table].select(
            F.lit(table).alias("dimension"),
            F.col(key).cast("string").alias("member_id"),
            F.expr(_NATURAL_KEYS[table][1]).cast("string").alias("meaning"),
        )
        for key, table in DIMENSION_OF.items()
    )
    expected = _compute_fingerprints(
        silver,
        {
            table: F.expr(silver_expr)
            for table, (silver_expr, _) in _NATURAL_KEYS.items()
        },
    )
    actual = _compute_fingerprints(
        star.fact, {table: F.col(key) for key, table in DIMENSION_OF.items()}
    )
    is_member = F.isnotnull("meaning")
    has_key = F.isnotnull("member_id")
    return (
        members.join(
            expected.toDF("dimension", "meaning", "due"),
            ["dimension", "meaning"],
            "left",
        )
        .join(
            actual.toDF("dimension", "member_id", "held"),
            ["dimension", "member_id"],
            "full",
        )
        .groupBy("dimension")
        .agg(
            F.count_if(is_member).alias("members"),
            sum_if(is_member, "held.rows").alias("linked_rows"),
            sum_if(~has_key, "held.rows").alias("unlinked_rows"),
            sum_if(has_key & ~is_member, "held.rows").alias("dangling_rows"),
            F.count_if(is_member & ~F.expr("held <=> due")).alias("mismatched_members"),
        )
        .withColumn(
            "verdict",
            F.expr("if(dangling_rows + mismatched_members = 0, 'ok', 'fail')"),
        )
    )


def star_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and check that its foreign keys resolve to silver's dates and labels."""
    warehouse = create_warehouse_for_star(spark, data_dir, earlier_keys=True)
    load_star(warehouse)
    return audit_links(warehouse.read(SILVER), Star.stored(warehouse))
