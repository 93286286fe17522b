"""Mix sources to target weights by allocating a token budget over a domain-language-source tree."""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.prefix_sums import compute_partition_offsets
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import create_small_table

OTHER = "*"

Leaf = tuple[str, str, str]


@dataclass(frozen=True)
class DomainWeights:
    """Sampling weights for a domain, its languages, and the sources within each language.

    Weights are relative to their siblings. ``OTHER`` is the catch-all for null and unlisted values.
    """

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Recipe:
    """Mixture config: domain weights, token budget, maximum epochs per document, and seed.

    ``budget`` defaults to the total token count of the corpus.
    """

    domains: Mapping[str, DomainWeights]
    budget: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        sources = [
            source for domain in self.domains.values() for source in domain.sources
        ]
        if len(set(sources)) < len(sources):
            raise ValueError("a source belongs to one domain")
        if any(min(weights) < 0 for weights in self.leaves().values()):
            raise ValueError("a weight can't be negative")

    def leaves(self) -> dict[Leaf, tuple[float, float, float]]:
        """Map each (domain, language, source) path to its weights at those three levels."""
        return {
            (name, language, source): (domain.weight, language_weight, source_weight)
            for name, domain in self.domains.items()
            for language, language_weight in domain.languages.items()
            for source, source_weight in domain.sources.items()
        }


def estimate_token_count() -> Column:
    """Estimate tokens without a tokenizer: the word count of ``text`` plus one EOS token."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long") + 1


def allocate_leaf_budgets(
    recipe: Recipe, token_counts: Mapping[Leaf, int]
) -> dict[Leaf, int]:
    """Allocate the token budget top-down, given the tokens available in each leaf.

    Each node is capped at ``max_epochs`` times the tokens in its leaves. Any shortfall is
    redistributed to its siblings by weight, and to the rest of the tree only once they are also
    at capacity.
    """
    weights = recipe.leaves()
    budgets = dict.fromkeys(token_counts, 0)

    def allocate(budget: int, leaves: list[Leaf], depth: int) -> None:
        if depth == len(leaves[0]):
            budgets[leaves[0]] = budget
            return
        children = defaultdict(list)
        for leaf in leaves:
            children[leaf[depth]].append(leaf)
        child_weights = {
            name: Fraction(weights[subtree[0]][depth])
            for name, subtree in children.items()
        }
        capacity = {
            name: recipe.max_epochs * sum(token_counts[leaf] for leaf in subtree)
            for name, subtree in children.items()
        }
        remaining_weight = sum(child_weights.values())
        for name in sorted(
            children, key=lambda name: (capacity[name] / child_weights[name], name)
        ):
            allocated = min(
                capacity[name],
                math.ceil(budget * child_weights[name] / remaining_weight),
            )
            allocate(allocated, children[name], depth + 1)
            budget = budget - allocated
            remaining_weight = remaining_weight - child_weights[name]

    if active_leaves := [leaf for leaf in token_counts if all(weights[leaf])]:
        allocate(
            sum(token_counts.values()) if recipe.budget is None else recipe.budget,
            active_leaves,
            0,
        )
    return budgets


def mix_sources(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents, returning one row per sample with its ``domain`` and zero-based ``epoch``.

    In each epoch, a leaf's documents are ordered by a hash of seed, epoch and id. The epochs are
    concatenated and every document that starts within the leaf's budget is sampled, so the budget
    is exceeded by less than one document. Increasing a leaf's budget only adds samples.
    ``tokens`` defaults to :func:`estimate_token_count`. The text column is never shuffled.

    A null or unlisted ``source`` or ``lang`` falls under ``OTHER``, or has zero weight if the
    recipe has no such branch. Null text is treated as empty and a null token count as 0. Rows with
    the same id, including null, share a position in each epoch and are sampled together. Empty
    input gives empty output. Existing ``domain`` and ``epoch`` columns are overwritten; all other
    columns pass through.
    """
    sampled, plan_col, epoch_col = _sample_documents(docs, recipe, tokens)
    annotated = sampled.withColumns(
        {"domain": F.col(plan_col)["domain"], "epoch": F.col(epoch_col)}
    )
    return annotated.drop(plan_col, epoch_col)


def resample(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample as in :func:`mix_sources`, but return only the input columns, unchanged."""
    sampled, plan_col, epoch_col = _sample_documents(docs, recipe, tokens)
    return sampled.drop(plan_col, epoch_col)


def _sample_documents(
    docs: DataFrame, recipe: Recipe, tokens: Column | None
) -> tuple[DataFrame, str, str]:
    """Return the sampled rows and the names of their temporary plan and epoch columns."""
    leaf_col, plan_col, epoch_col = make_temp_column_names(
        docs, "_leaf", "_plan", "_epoch"
    )
    tokens = (
        estimate_token_count() if tokens is None else F.zeroifnull(tokens).cast("long")
    )
    sizes = materialize(
        docs.select(_leaf_index(recipe).alias("leaf"), "doc_id", tokens.alias("tokens"))
    )
    plans = _build_sampling_plans(sizes, recipe).toDF(leaf_col, plan_col)
    full_epochs = F.col(plan_col)["whole_epochs"]
    in_partial_epoch = _shuffle_key(recipe, full_epochs) <= F.col(plan_col)["last_turn"]
    num_samples = full_epochs + F.when(in_partial_epoch, 1).otherwise(0)
    epochs = F.when(num_samples > 0, F.sequence(F.lit(0), num_samples - 1))
    with_plans = docs.withColumn(leaf_col, _leaf_index(recipe)).join(
        F.broadcast(plans), leaf_col
    )
    return (
        with_plans.withColumn(epoch_col, F.explode(epochs)).drop(leaf_col),
        plan_col,
        epoch_col,
    )


def _build_sampling_plans(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's number of full epochs and the cutoff shuffle key of its partial epoch.

    The recipe bounds the number of leaves regardless of the data, so they are safe to collect and
    broadcast. Token counts are aggregated into buckets by the leading bits of the shuffle key.
    Only the bucket containing a leaf's cutoff is then shuffled, with one row per key.
    """
    leaves = list(recipe.leaves())
    token_counts = dict(
        sizes.dropna(subset="leaf").groupBy("leaf").sum("tokens").collect()
    )
    budgets = allocate_leaf_budgets(
        recipe, {leaves[leaf]: tokens for leaf, tokens in token_counts.items()}
    )
    quotas = [
        (leaf, leaves[leaf][0], *divmod(budgets[leaves[leaf]], max(tokens, 1)))
        for leaf, tokens in token_counts.items()
    ]
    schema = "leaf int, domain string, whole_epochs int, rest long"
    quotas = create_small_table(sizes.sparkSession, quotas, schema)

    shuffle_key = _shuffle_key(recipe, F.col("whole_epochs"))
    bucket = F.shiftright(
        shuffle_key, 64 - get_shuffle_partitions(sizes.sparkSession).bit_length()
    )
    bucketed = sizes.join(F.broadcast(quotas), "leaf").withColumns(
        {"turn": shuffle_key, "part": bucket}
    )
    cutoff_buckets = materialize(_find_budget_cutoff(bucketed, "part"))
    boundary_rows = bucketed.drop("rest").join(
        F.broadcast(cutoff_buckets), ["leaf", "part"]
    )
    cutoffs = quotas.join(_find_budget_cutoff(boundary_rows, "turn"), "leaf", "left")
    plan = F.struct("domain", "whole_epochs", F.col("turn").alias("last_turn")).alias(
        "plan"
    )
    return materialize(cutoffs.select("leaf", plan))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's last ``order_col`` value that starts within the remaining budget, ``rest``.

    The returned ``rest`` is the budget remaining at the start of that value.
    """
    offsets = compute_partition_offsets(
        df, order_col, ["leaf", "rest"], start=F.col("tokens")
    ).filter("start < rest")
    remaining = F.col("rest") - F.col("start")
    return offsets.groupBy("leaf").agg(
        F.max(order_col).alias(order_col), F.min(remaining).alias("rest")
    )


def _shuffle_key(recipe: Recipe, epoch: Column) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch, "doc_id")


def _leaf_index(recipe: Recipe) -> Column:
    """Return the index of a document's leaf, or null if no leaf in the recipe matches."""
    leaf_indices = defaultdict(dict)
    for index, (_, language, source) in enumerate(recipe.leaves()):
        leaf_indices[source][language] = index
    sources = F.from_json(
        F.lit(json.dumps(leaf_indices)), "map<string, map<string, int>>"
    )
    languages = F.coalesce(sources[F.col("source")], sources[OTHER])
    return F.coalesce(languages[F.col("lang")], languages[OTHER])
