"""Test budget allocation against hand-computed values and sampling against brute force."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import (
    OTHER,
    DomainWeights,
    Recipe,
    allocate_leaf_budgets,
    mix_sources,
    resample,
)
from tests.llm.support import (
    assert_passed_through,
    dicts,
    make_documents,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import values

RECIPE = Recipe(
    {
        "web": DomainWeights(3, {"en": 2, OTHER: 1}, {"crawl": 1, OTHER: 1}),
        "books": DomainWeights(1, {"en": 1}, {"library": 1}),
    },
    budget=1200,
    max_epochs=2,
)
LEAVES = list(RECIPE.leaves())


@pytest.mark.parametrize(
    "supply, expected",
    [
        pytest.param(
            [999, 999, 999, 999, 999], [300, 300, 150, 150, 300], id="no shortage"
        ),
        pytest.param(
            [50, 999, 999, 999, 999],
            [100, 500, 150, 150, 300],
            id="to the other source",
        ),
        pytest.param(
            [50, 100, 999, 999, 999], [100, 200, 300, 300, 300], id="to the language"
        ),
        pytest.param(
            [50, 100, 0, 50, 999], [100, 200, 0, 100, 800], id="to the other domain"
        ),
        pytest.param([1, 2, 3, 4, 5], [2, 4, 6, 8, 10], id="all exhausted"),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(supply, expected):
    assert (
        list(allocate_leaf_budgets(RECIPE, dict(zip(LEAVES, supply))).values())
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 500), min_size=5, max_size=5), st.integers(0, 3000))
def test_rounding_preserves_total_token_budget(supply, budget):
    budgets = allocate_leaf_budgets(
        replace(RECIPE, budget=budget), dict(zip(LEAVES, supply))
    )
    assert sum(budgets.values()) == min(budget, 2 * sum(supply))
    assert all(
        0 <= allocated <= 2 * available
        for allocated, available in zip(budgets.values(), supply)
    )


def test_recipe_rejects_source_in_multiple_domains():
    with pytest.raises(ValueError, match="one domain"):
        Recipe({name: DomainWeights(1, {"en": 1}, {"crawl": 1}) for name in "ab"})


@pytest.mark.parametrize("seed, budget", [(0, 3000), (1, 12_000)])
def test_each_leaf_fills_its_budget_in_epoch_and_hash_order(
    spark, as_if_large, seed, budget
):
    rng = random.Random(6)
    recipe = replace(RECIPE, seed=seed, budget=budget)
    languages = ["en", "en", "de", None]
    sources = ["crawl"] * 6 + ["library", "new", None]
    texts = [None, "", *("word " * rng.randrange(40) for _ in range(400))]
    docs = make_documents(
        spark,
        [
            (n, text, *map(rng.choice, (languages, sources)))
            for n, text in enumerate(texts)
        ],
    )
    epoch_sort_keys = F.array(
        [F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id") for epoch in range(2)]
    )
    rows_by_leaf = defaultdict(list)
    for row in dicts(docs.withColumn("turns", epoch_sort_keys)):
        source = row["source"] if row["source"] in ("crawl", "library") else OTHER
        domain = "books" if source == "library" else "web"
        leaf = (domain, "en" if row["lang"] == "en" else OTHER, source)
        rows_by_leaf[leaf].append(
            row | {"tokens": len(split_on_whitespace(row["text"])) + 1}
        )
    supply = {leaf: sum(row["tokens"] for row in rows_by_leaf[leaf]) for leaf in LEAVES}
    expected = []
    for leaf, remaining_budget in allocate_leaf_budgets(recipe, supply).items():
        for epoch in range(2):
            for row in sorted(rows_by_leaf[leaf], key=lambda row: row["turns"][epoch]):
                expected += [(row["doc_id"], epoch, leaf[0])] * (remaining_budget > 0)
                remaining_budget -= row["tokens"]
    assert values(mix_sources(docs, recipe), "doc_id", "epoch", "domain") == sorted(
        expected
    )


def test_resample_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [(None, "a b"), (1, None), (1, None), (2, "c " * 500_000)]
    clashing_cols = ("epoch", "domain", "leaf", "tokens", "_plan")
    docs = with_clashing_columns(make_documents(spark, rows), *clashing_cols)
    sampled_df = resample(docs, replace(RECIPE, budget=10**9))
    assert sampled_df.columns == docs.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in dicts(sampled_df)
    ) == Counter(rows * 2)
    assert_passed_through(dicts(sampled_df), *clashing_cols)


def test_rows_with_same_id_are_sampled_together(spark, as_if_large):
    docs = make_documents(
        spark, [*[(None, "a b")] * 300, *[(n, "a b") for n in range(600)]]
    )
    sampled_id_counts = [
        Counter(
            row["doc_id"]
            for row in dicts(resample(docs, replace(RECIPE, budget=budget)))
        )
        for budget in (0, 3, 2700 - 3)
    ]
    assert [(counts[None], counts.total()) for counts in sampled_id_counts] == [
        (0, 0),
        (0, 1),
        (300, 899),
    ]
