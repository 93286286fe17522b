"""Compare the generic operators with brute force, using a hot key that holds a third of the rows."""

import math
import random
import re
from collections import Counter
from functools import partial
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DuplicateKeysError
from tallyhouse.operators import dedup
from tallyhouse.operators.components import find_terminal_nodes, connected_components
from tallyhouse.operators.joins import (
    SMALL_TABLE_SETTING,
    is_small,
    lookup_join,
    salted_lookup_join,
    with_group_totals,
)
from tallyhouse.operators.quantiles import estimated_quantiles, exact_quantiles
from tallyhouse.operators.ranking import with_ranks, with_row_number, with_running_total
from tallyhouse.operators.similarity import find_min_neighbours
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tests.support import frame, get_physical_plan, values

HOT_KEY = "hot"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed ``(key, place, value)`` tuples, where ``place`` is the unique row position."""
    rng = random.Random(1)
    keys = [HOT_KEY] * 200 + [f"key {rng.randrange(150)}" for _ in range(400)]
    rng.shuffle(keys)
    return [
        (key, position, rng.choice([0, 7, position**2]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(spark, skewed):
    return materialize(
        frame(spark, skewed, "key string, place int, value bigint").repartition(4)
    )


@pytest.fixture
def few_frequent(as_if_large, monkeypatch):
    """Let only three hot keys bypass the join, so the other duplicate keys exercise it."""
    monkeypatch.setattr(
        dedup, "among_most_frequent", partial(dedup.among_most_frequent, most=3)
    )


def get_first_positions(rows):
    return sorted({key: position for key, position, _ in reversed(rows)}.values())


def test_first_per_key_applies_group_limit_before_shuffle(table, skewed, as_if_large):
    deduplicated_df = dedup.get_first_per_key(table, F.col("key"), [F.asc("place")])
    assert values(deduplicated_df, "place") == get_first_positions(skewed)
    assert "Partial" in get_physical_plan(deduplicated_df).partition("Exchange")[2]


@pytest.mark.parametrize(
    "small_bytes, join",
    [(0, ["SortMergeJoin"]), (4000, ["BroadcastHashJoin"]), (10**6, [])],
)
def test_all_dedup_strategies_mark_same_rows(
    spark, table, skewed, few_frequent, small_bytes, join
):
    """Cover size thresholds that fit nothing, only the duplicate hashes, or the whole table."""
    spark.conf.set(SMALL_TABLE_SETTING, small_bytes)
    marked_df = dedup.mark_first_per_key(table, F.col("key"), [F.asc("place")])
    assert re.findall(r"\w+Join", get_physical_plan(marked_df)) == join
    actual = values(marked_df)
    assert sorted(row[:3] for row in actual) == sorted(skewed)
    assert sorted(
        position for _, position, _, is_first in actual if is_first
    ) == get_first_positions(skewed)


def test_hash_collisions_do_not_merge_distinct_keys(
    table, skewed, few_frequent, monkeypatch
):
    def with_colliding_hash(df, key):
        return df.withColumn("_hash", F.xxhash64(key) % 50)

    monkeypatch.setattr(dedup, "_with_hash", with_colliding_hash)
    marked_df = dedup.mark_first_per_key(table, F.col("key"), [F.asc("place")])
    assert values(marked_df.filter(dedup.IS_FIRST), "place") == get_first_positions(
        skewed
    )


def test_candidate_duplicates_are_rows_with_duplicate_keys(table, skewed, few_frequent):
    counts = Counter(key for key, _, _ in skewed)
    expected = sorted(row for row in skewed if counts[row[0]] > 1)
    assert values(dedup.find_candidate_duplicates(table, F.col("key"))) == expected


def test_require_unique_counts_duplicate_keys_not_rows(table, skewed):
    dedup.require_unique(table, "place", "places")
    with pytest.raises(DuplicateKeysError) as exc_info:
        dedup.require_unique(table, "key", "keys")
    rows_per_key = Counter(key for key, _, _ in skewed).values()
    assert exc_info.value.key_count == sum(count > 1 for count in rows_per_key)


def test_is_small_requires_materialized_table_within_threshold(spark, table, request):
    assert is_small(table) and not is_small(spark.range(1))
    request.getfixturevalue("as_if_large")
    assert not is_small(table)


@pytest.mark.parametrize(
    "wide", ["text", "array(text)", "struct(text)", "map(1, array(text))"]
)
def test_is_small_rejects_large_compressible_values(spark, wide):
    df = spark.range(5000).selectExpr("id AS key", "repeat('note ', 2000) AS text")
    materialized_df = materialize(df.selectExpr("key", f"{wide} AS wide"))
    assert files.fits_size_limit(materialized_df, 10**6)
    assert not is_small(materialized_df) and is_small(materialized_df.select("key"))


def test_table_small_only_on_disk_is_not_broadcast_by_default(spark):
    lookup_df = materialize(
        spark.range(5000).selectExpr("id AS key", "repeat('note ', 2000) AS text")
    )
    joined_df = lookup_join(
        spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key"), lookup_df, "key"
    )
    assert "BroadcastExchange" not in get_physical_plan(joined_df)
    assert values(joined_df.agg(F.count("*"), F.count("text"))) == [(9000, 6333)]


def test_million_identical_rows_are_salted_by_default(spark, monkeypatch):
    original_marked, groupings = dedup._marked, []

    def record_grouping(df, key, order, *group_columns):
        groupings.append(group_columns)
        return original_marked(df, key, order, *group_columns)

    monkeypatch.setattr(dedup, "_marked", record_grouping)
    duplicates_df = materialize(
        spark.range(10**6).selectExpr("repeat('same', 5) AS key", "1 AS place")
    )
    assert files.fits_size_limit(duplicates_df, 10**5)
    marked_df = dedup.mark_first_per_key(duplicates_df, F.col("key"), [F.asc("place")])
    assert groupings == [("_salt",), ()]
    assert values(marked_df.groupBy(dedup.IS_FIRST).count()) == [
        (False, 10**6 - 1),
        (True, 1),
    ]


def test_salted_lookup_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 900, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = materialize(
        spark.range(0, 900, 2).selectExpr("id AS key", "id + 1 AS next")
    )
    joined_df = salted_lookup_join(df, lookup_df, "key", "inner", frequent_keys=1)
    actual = values(joined_df, "key", "next", F.spark_partition_id())
    assert [row[:2] for row in actual] == [
        (n, n + 1) for n in values(df, "key") if n % 2 == 0
    ]
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in actual if key == 0
            ).values()
        )
        < 200
    )


def test_chains_resolve_to_terminal_nodes(spark):
    edges_df = frame(
        spark,
        [(n + 1, n) for n in range(9)] + [(20, 3), (31, 30)],
        "node int, next int",
    )
    assert values(find_terminal_nodes(edges_df)) == [
        (n, 0) for n in (*range(1, 10), 20)
    ] + [(31, 30)]


def test_lookup_join_with_large_table_preserves_all_rows(
    spark, table, skewed, as_if_large
):
    lookup = {HOT_KEY: 0} | {f"key {number}": number for number in range(0, 150, 2)}
    lookup_df = materialize(frame(spark, lookup.items(), "key string, number int"))
    df = table.unionByName(
        frame(spark, [(None, -1, 0)], "key string, place int, value bigint")
    )
    expected = [(-1, None)] + [
        (position, lookup.get(key)) for key, position, _ in skewed
    ]
    assert (
        values(lookup_join(df, lookup_df, "key", frequent_keys=3), "place", "number")
        == expected
    )


def test_group_totals_are_added_to_every_row(table, skewed, as_if_large):
    totals = Counter()
    for key, _, value in skewed:
        totals[key] += value
    totals_df = with_group_totals(table, ["key"], "place", total=(F.sum, "value"))
    assert values(totals_df, "place", "total") == [
        (position, totals[key]) for key, position, _ in skewed
    ]


def test_running_totals_carry_across_range_boundaries(table, skewed, as_if_large):
    overall_df = with_running_total(table, "total", F.col("value"), ["place"])
    assert values(overall_df, "place", "total") == list(
        enumerate(accumulate(r[2] for r in skewed))
    )
    per_key_df = with_running_total(table, "total", F.lit(1), ["place"], within=["key"])
    assert values(per_key_df.filter(F.col("key") == HOT_KEY), "total") == list(
        range(1, 201)
    )


def test_rows_are_numbered_without_gaps_in_each_group(table, skewed, either_size):
    keys = [key for key, _, _ in skewed]
    expected = [
        (position, keys[: position + 1].count(key)) for position, key in enumerate(keys)
    ]
    numbered_df = with_row_number(table, "number", ["place"], within=["key"])
    assert values(numbered_df, "place", "number") == expected
    assert ("number", "bigint") in numbered_df.dtypes


def test_ties_share_rank_and_leave_gaps(table, skewed, either_size):
    expected = [
        (position, 1 + sum(row[2] > value for row in skewed))
        for _, position, value in skewed
    ]
    assert values(with_ranks(table, rank=F.col("value")), "place", "rank") == expected


@pytest.mark.parametrize("quantiles", [exact_quantiles, estimated_quantiles])
def test_quantiles_of_small_groups_are_exact(table, skewed, as_if_large, quantiles):
    permilles, expected = [1, 500, 999], []
    for key in sorted({key for key, _, _ in skewed}):
        sorted_values = sorted(row[2] for row in skewed if row[0] == key)
        for permille in permilles:
            rank = math.ceil(len(sorted_values) * permille / 1000)
            expected.append(
                (key, permille, len(sorted_values), sorted_values[rank - 1])
            )
    quantiles_df = quantiles(table, "key", "value", permilles)
    assert values(quantiles_df, "key", "permille", "row_count", "value") == expected


def test_connected_components_of_permuted_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *[(50, leaf) for leaf in range(40, 45)],
        (40, 50),
        (9, 9),
    ]
    components_df = connected_components(
        frame(spark, edges, "node bigint, neighbour bigint")
    )
    expected = [(node, 40) for node in (40, 41, 42, 43, 44, 50)] + [
        (n, 100) for n in sorted(chain)
    ]
    assert values(components_df, "node", "component") == expected


def levenshtein(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_min_neighbours_match_brute_force_for_short_and_long_strings(spark):
    rng, alphabet = random.Random(3), "ab𝒳"

    def apply_random_edit(text):
        position = rng.randrange(len(text) + 1)
        suffix = text[position + rng.randrange(2) :]
        return text[:position] + rng.choice(["", *alphabet]) + suffix

    texts = []
    for length in (0, 1, 2, 5, 15, 17, 40, 258):
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(6):
            variants.append(apply_random_edit(rng.choice(variants)))
        texts += variants
    rng.shuffle(texts)

    expected = {}
    for (neighbour, left), (node, right) in combinations(enumerate(texts), 2):
        if abs(len(left) - len(right)) <= 2:
            for edits in range(levenshtein(left, right), 3):
                expected.setdefault((node, edits), neighbour)
    rows = [(node, "here", text) for node, text in enumerate(texts)] + [
        (99, "there", texts[0])
    ]
    texts_df = materialize(frame(spark, rows, "node bigint, scope string, text string"))
    actual = values(
        find_min_neighbours(texts_df, [0, 1, 2]), "node", "edits", "neighbour"
    )
    assert actual == sorted(
        (*search_key, neighbour) for search_key, neighbour in expected.items()
    )
