"""Label quality reports: normalization results and the typos that remain after normalization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_label, is_non_empty
from tallyhouse.operators.columns import union_all, with_columns_no_pushdown
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, with_group_totals
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.operators.similarity import find_min_neighbours, find_spanning_edges
from tallyhouse.plans.conform import (
    LABEL_COLUMNS,
    BronzeFrames,
    read_bronze,
    read_transactions,
)
from tallyhouse.plans.dimensions import (
    LOCATION,
    LabelDimension,
    read_existing_dimensions,
)
from tallyhouse.plans.marts import TOP_CITIES
from tallyhouse.plans.star import Star, read_star
from tallyhouse.plans.synonyms import resolve_final_labels
from tallyhouse.settings import DEFAULTS, KNOWN_CITIES, Settings
from tallyhouse.sources.scratch import materialize

# A correct label is assumed to be at least this many times as frequent as any one of its typos.
TYPO_RATIO = 20


def count_raw_spellings(
    bronze: BronzeFrames,
    attributes: Sequence[str] = tuple(LABEL_COLUMNS),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each raw value with its normalized label and row count.

    Rows are aggregated first so that each distinct value is normalized only once.
    """
    raw_labels = union_all(df.select(*attributes) for df in bronze.values())
    counts = (
        raw_labels.unpivot([], list(attributes), "attribute", "raw_value")
        .groupBy("attribute", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    label_exprs = [
        F.when(
            F.col("attribute") == name,
            normalize_label(F.col("raw_value"), settings.synonyms[name]),
        )
        for name in attributes
    ]
    normalized = with_columns_no_pushdown(counts, label=F.coalesce(*label_exprs))
    return normalized.select("attribute", "raw_value", "label", "row_count")


def _number_by_frequency(counts: DataFrame) -> DataFrame:
    sort_order = [F.desc("label_rows"), "label", "attribute"]
    return materialize(with_row_number(materialize(counts), "node", sort_order))


def rank_labels_by_frequency(silver: DataFrame) -> DataFrame:
    """Materialize silver's label counts, with ``node`` as the rank by descending frequency."""
    return _number_by_frequency(
        silver.unpivot([], LABEL_COLUMNS, "attribute", "label")
        .filter(is_non_empty(F.col("label")))
        .groupBy("attribute", "label")
        .agg(F.count("*").alias("label_rows"))
    )


def _to_match_texts(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("node", "attribute AS scope", "lower(label) AS text")


def _find_merge_candidates(labels: DataFrame) -> DataFrame:
    """For each label and edit distance (``edits``), find the most frequent label within range."""
    targets = labels.selectExpr(
        "node AS neighbour", "label AS suggested_label", "label_rows AS suggested_rows"
    )
    candidates = lookup_join(
        find_min_neighbours(_to_match_texts(labels), [0, 1, 2]), targets, "neighbour"
    )
    return labels.join(candidates, "node").filter("suggested_rows > label_rows")


def suggest_merges(labels: DataFrame) -> DataFrame:
    """For each label, suggest the nearest more frequent label within an edit distance of two.

    Expects the output of :func:`rank_labels_by_frequency`.
    """
    return (
        _find_merge_candidates(labels)
        .groupBy("node", "attribute", "label", "label_rows")
        .agg(
            F.min_by("suggested_label", "edits").alias("suggested_label"),
            F.min_by("suggested_rows", "edits").alias("suggested_rows"),
            F.min("edits").alias("distance"),
        )
        .drop("node")
    )


def cluster_labels(labels: DataFrame) -> DataFrame:
    """Cluster labels into connected components, linking those within an edit distance of one.

    Expects the output of :func:`rank_labels_by_frequency`. A cluster's canonical label is its most
    frequent one.
    """
    components = connected_components(
        find_spanning_edges(_to_match_texts(labels), edits=1)
    )
    assignments = labels.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_labels = labels.selectExpr(
        "node AS component", "label AS canonical_label"
    )
    clusters = with_group_totals(
        lookup_join(assignments, canonical_labels, "component"),
        ["component"],
        "node",
        cluster_labels=(F.sum, F.lit(1)),
        cluster_rows=(F.sum, "label_rows"),
    )
    return clusters.select(
        "attribute",
        "label",
        "label_rows",
        "canonical_label",
        "cluster_labels",
        "cluster_rows",
    )


def _is_transposition(left: Column, right: Column) -> Column:
    """Check whether two strings, assumed to be two edits apart, differ only in character order."""
    return F.sort_array(F.split(F.lower(left), "")) == F.sort_array(
        F.split(F.lower(right), "")
    )


def merge_typo_labels(
    star: Star,
    dimension: LabelDimension,
    trusted: DataFrame | None = None,
    ratio: int = TYPO_RATIO,
) -> Star:
    """Return the star schema with a dimension's likely typos replaced by their correct labels.

    A label is a likely typo of another that is one edit away (a substitution, deletion, insertion
    or transposition) and at least ``ratio`` times as frequent. Two edits require the square of that
    ratio. Chains of typos resolve to the final label, and labels in ``trusted``, an earlier version
    of the dimension table, are never replaced. Keys and fact rows are unchanged, so reports that
    group by label can be corrected without a reload.
    """
    counts = star.describe(
        star.fact.groupBy(dimension.key).count(), dimension.key
    ).select(
        F.lit(dimension.attribute).alias("attribute"),
        F.col(dimension.label).alias("label"),
        F.col("count").alias("label_rows"),
    )
    candidates = _find_merge_candidates(_number_by_frequency(counts))
    if trusted is not None:
        trusted_labels = trusted.select(F.col(dimension.label).alias("label"))
        candidates = candidates.join(trusted_labels, "label", "left_anti")
    is_single_edit = (F.col("edits") < 2) | _is_transposition(
        F.col("label"), F.col("suggested_label")
    )
    score = F.col("suggested_rows") * F.when(is_single_edit, ratio).otherwise(1)
    best_match = F.min_by("suggested_label", F.struct(-score, "neighbour"))
    corrections = (
        candidates.filter(score >= ratio**2 * F.col("label_rows"))
        .groupBy("attribute", "label")
        .agg(best_match.alias("final_label"))
    )
    corrected_dim = (
        star.tables[dimension.table]
        .join(
            resolve_final_labels(corrections),
            F.col(dimension.label) == F.col("label"),
            "left",
        )
        .select(dimension.key, F.coalesce("final_label", dimension.label))
        .toDF(dimension.key, dimension.label)
    )
    return Star(star.fact, {**star.tables, dimension.table: materialize(corrected_dim)})


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw status, card type and city with its frequency and normalized label."""
    return count_raw_spellings(read_bronze(spark, data_dir))


def unknown_cities(
    spark: SparkSession, data_dir: str, known: Sequence[str] = KNOWN_CITIES
) -> DataFrame:
    """Count rows for each normalized city name not in ``known``. These rows are not rejected."""
    return (
        count_raw_spellings(read_bronze(spark, data_dir), ["city"])
        .filter(~F.col("label").isin(*known))
        .groupBy(F.col("label").alias("city"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def label_merge_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new synonyms that map each suspected typo to its most likely correct label."""
    return suggest_merges(rank_labels_by_frequency(read_transactions(spark, data_dir)))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate labels and assign each cluster a canonical label to merge into."""
    return cluster_labels(rank_labels_by_frequency(read_transactions(spark, data_dir)))


def top_cities_without_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by volume and failure rate after correcting likely typos in their names."""
    trusted = read_existing_dimensions(spark, data_dir)[LOCATION.table]
    return TOP_CITIES.build(
        merge_typo_labels(read_star(spark, data_dir), LOCATION, trusted)
    )
