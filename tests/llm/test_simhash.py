"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash
from tallyhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan, values


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_reference(spark, either_size):
    rng = random.Random(3)
    words = make_unique_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\twords",
        "ÉCOLE x y z",
        "école x y z",
        make_unique_text(9, 20_000),
    ]
    for _ in range(40):
        words[rng.randrange(400)] = make_unique_text(rng.random(), 1)
        texts.append(" ".join(words))
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = reference_components(range(len(texts)), similar_pairs)
    actual = dicts(find_near_duplicate_groups(make_documents(spark, texts)))
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root_id]) > 3
        for doc_id, root_id in expected.items()
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(max_distance=5, segments=4)]
)
def test_large_buckets_preserve_components_without_emitting_all_pairs(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(simhash, "_BLOCK", 4)
    rng, fingerprints = random.Random(5), set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        bits = rng.choice([range(64), range(26, 38)])
        for _ in range(rng.choice([2, 2, 40])):
            flipped_bits = rng.sample(bits, rng.randrange(5))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= settings.max_distance
    ]
    fingerprints_df = materialize(frame(spark, zip(fingerprints), "fingerprint long"))
    edges = values(find_near_duplicate_edges(fingerprints_df, settings))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )
    assert len(edges) < len(fingerprints) < len(similar_pairs)


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (make_unique_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (7, None),
    ]
    rows += [
        (8, ""),
        (None, text_c),
        (None, text_c),
        *[(doc_id, text_d) for doc_id in range(20, 220)],
    ]
    clashing_cols = ("fingerprint", "root", "count", "_identity", "_copy")
    actual = dicts(
        drop_near_duplicates(
            with_clashing_columns(make_documents(spark, rows), *clashing_cols)
        )
    )
    expected = [(5, text_a), (5, text_b), (7, None), (20, text_d), (None, text_c)]
    assert len(actual) == 5 and {(row["doc_id"], row["text"]) for row in actual} == set(
        expected
    )
    assert_passed_through(actual, *clashing_cols)


def test_dedup_shuffles_documents_and_representatives_once_each(spark, as_if_large):
    deduped_df = drop_near_duplicates(
        materialize(
            make_documents(spark, [make_unique_text(1, 9), make_unique_text(2, 9)])
        )
    )
    shuffles = [
        node
        for node in get_physical_plan(deduped_df).splitlines()
        if "hashpartitioning" in node
    ]
    assert sum("_identity" in node for node in shuffles) == 2
