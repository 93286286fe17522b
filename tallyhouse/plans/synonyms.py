"""Label synonyms stored in the warehouse, which every load applies after the configured ones.

The mapping grows with the typos in the data, so it is a lookup table rather than a setting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import find_terminal_nodes
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.conform import LABEL_COLUMNS
from tallyhouse.sources.warehouse import Warehouse

SYNONYMS = "label_synonyms"


def resolve_final_labels(replacements_df: DataFrame) -> DataFrame:
    """Transitively resolve ``label`` to ``final_label`` mappings within each ``attribute``."""
    edges_df = replacements_df.selectExpr(
        "struct(attribute, label) AS node",
        "struct(attribute, final_label AS label) AS next",
    )
    return find_terminal_nodes(edges_df).selectExpr(
        "node.*", "next.label AS final_label"
    )


def add_synonyms(warehouse: Warehouse, replacements_df: DataFrame) -> None:
    """Store new synonyms, flattening chains so each label maps directly to its canonical label.

    Stored mappings take precedence: new mappings from or to an already replaced label are ignored.
    """
    synonyms_df = replacements_df.select("attribute", "label", "final_label")
    if warehouse.exists(SYNONYMS):
        stored_df = warehouse.read(SYNONYMS)
        for column in ("label", "final_label"):
            replaced_labels_df = stored_df.select(
                "attribute", F.col("label").alias(column)
            )
            synonyms_df = synonyms_df.join(
                replaced_labels_df, ["attribute", column], "left_anti"
            )
        synonyms_df = stored_df.unionByName(synonyms_df)
    warehouse.replace(SYNONYMS, resolve_final_labels(synonyms_df))


def apply_stored_synonyms(warehouse: Warehouse, conformed_df: DataFrame) -> DataFrame:
    """Map labels to their canonical values. Keys are computed later, so they reflect the mapping."""
    if not warehouse.exists(SYNONYMS):
        return conformed_df
    df = conformed_df
    synonyms_df = warehouse.read(SYNONYMS)
    for column in LABEL_COLUMNS:
        lookup_df = synonyms_df.filter(F.col("attribute") == column)
        lookup_df = lookup_df.select(F.col("label").alias(column), "final_label")
        df = lookup_join(
            df, lookup_df, column, counts=conformed_df.groupBy(column).count()
        )
        df = df.withColumn(column, F.coalesce("final_label", column)).select(
            conformed_df.columns
        )
    return df
