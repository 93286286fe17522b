"""Test greedy string tiling and contamination detection against brute-force references."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    OverlapThresholds,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.tiling import IndexedText, greedy_string_tiling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
)
from tests.support import frame, values

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        match_lengths = {}
        for item_pos in reversed(range(len(item))):
            for text_pos, token in enumerate(text):
                if token is not None and token == item[item_pos]:
                    match_lengths[item_pos, text_pos] = (
                        match_lengths.get((item_pos + 1, text_pos + 1), 0) + 1
                    )
        neg_length, item_pos, text_pos = min(
            [(-n, *starts) for starts, n in match_lengths.items()], default=(0, 0, 0)
        )
        if -neg_length < min_match:
            return tiles
        item[item_pos : item_pos - neg_length] = text[
            text_pos : text_pos - neg_length
        ] = [None] * -neg_length
        tiles.append((item_pos, text_pos, -neg_length))


_TOKENS = st.lists(st.sampled_from([2**61 - 1, -(3**38), 7**21]), max_size=40)


@settings(deadline=None, database=None, max_examples=300)
@given(_TOKENS, _TOKENS, st.integers(1, 4))
def test_karp_rabin_tiling_matches_reference(item, text, min_match):
    expected = reference_tiles(item, text, min_match)
    item = np.array(item, np.int64)
    text = np.array(text, np.int64)
    assert greedy_string_tiling(item, text, min_match) == expected
    assert IndexedText(text, min_match).tiles_of(item) == expected


def test_hash_collisions_do_not_produce_tiles():
    # A Thue-Morse sequence and its complement have equal polynomial hashes modulo 2^64.
    parity = np.bitwise_count(np.arange(2048)) % 2
    item = np.array([3, 5])[parity]
    text = np.array([5, 3])[parity]
    assert greedy_string_tiling(item, text, 2048) == []
    assert greedy_string_tiling(item, text, 1024) == [(0, 1024, 1024), (1024, 0, 1024)]


def test_tiling_scales_to_long_repetitive_texts(spark):
    docs = make_documents(spark, ["0 " * 500_000, "a b c d x " * 60_000])
    benchmark = frame(spark, [(1, "0 " * 200), (2, "a b c d " * 40)], BENCHMARK_SCHEMA)
    actual = dicts(find_contamination(docs, benchmark).drop("text"))
    tile_stats = [
        (row["item_id"], row["coverage"], len(row["tiles"])) for row in actual
    ]
    assert tile_stats == [(1, 1.0, 1), (2, 1.0, 40)]


def test_flags_perturbed_items_and_ignores_overlap_below_thresholds(spark):
    words = make_unique_text(1, 40).split()
    quarters = [" ".join(words[start : start + 10]) for start in range(0, 40, 10)]
    cases = [
        (f"{make_unique_text(2, 100_000)} {' '.join(words)}", 1.0),
        ("“" + ",\n".join(words).upper() + "”", 1.0),
        (f" {make_unique_text(3, 20)} ".join(reversed(quarters)), 1.0),
        (
            " ".join("other" if i % 8 == 7 else word for i, word in enumerate(words)),
            0.875,
        ),
        (" ".join(words[:20]), 0.5),
        (" ".join(words[:19]), None),
        (f"{quarters[0]} " * 9, None),
        (" ".join(reversed(words)), None),
        ("yes or no", None),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ]
    items = [
        (7, " ".join(words)),
        (9, " ".join(words)),
        (1, "Yes or no?"),
        (2, None),
        (None, ""),
    ]
    docs = make_documents(spark, [text for text, _ in cases])
    actual = dicts(find_contamination(docs, frame(spark, items, BENCHMARK_SCHEMA)))
    assert [row["coverage"] for row in actual] == [coverage for _, coverage in cases]
    outcomes = {(row["contaminated"], row["item_id"], row["n_items"]) for row in actual}
    assert outcomes == {(True, 7, 1), (False, None, 0)}
    assert actual[0]["tiles"] == [
        {"item_start": 0, "text_start": 100_000, "length": 40}
    ]
    assert [tile["text_start"] for tile in actual[2]["tiles"]] == [90, 60, 30, 0]


def test_finds_all_pairs_despite_common_phrases_and_filter_false_positives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "_FILTER_BITS", 1024)
    rng = random.Random(2)

    def generate_tokens(length_limit: int) -> list[str]:
        prefix = rng.choice([[], list("which"), list("whichofthese")])
        return prefix + rng.choices("abcdefg", k=rng.randrange(length_limit))

    items = list({tuple(generate_tokens(20)) for _ in range(30)})
    texts = [generate_tokens(60) for _ in range(80)]
    expected = []
    for tokens in texts:
        covered_counts = [
            sum(tile[2] for tile in reference_tiles(item, tokens, 3)) for item in items
        ]
        match_coverages = [
            count / len(item)
            for count, item in zip(covered_counts, items)
            if count >= max(math.ceil(len(item) * 6 / 10), min(len(item), 8), 1)
        ]
        expected.append((len(match_coverages), max(match_coverages, default=None)))
    benchmark = frame(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    result_df = find_contamination(
        make_documents(spark, map(" ".join, texts)),
        benchmark,
        OverlapThresholds(3, 0.6),
    )
    assert [(row["n_items"], row["coverage"]) for row in dicts(result_df)] == expected
    assert len(set(expected)) > 5


def test_full_benchmark_dump_matches_every_item(spark):
    items = [make_unique_text(seed, 30) for seed in range(2500)]
    dump_df = make_documents(spark, ["\n".join(items)])
    result_df = find_contamination(
        dump_df, frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert values(result_df, "n_items", "item_id", "coverage") == [(2500, 0, 1.0)]


def test_drop_contaminated_filters_on_text_only(spark, either_size):
    item = make_unique_text(1, 20)
    clean_text = make_unique_text(2, 20)
    rows = [(1, item), (1, clean_text), (1, clean_text), (None, item), (None, None)]
    clashing_cols = ("contaminated", "item_id", "text_key", "_finding")
    docs = with_clashing_columns(make_documents(spark, rows), *clashing_cols)
    clean_df = drop_contaminated(docs, frame(spark, [(None, item)], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs.columns
    assert [row["text"] for row in dicts(clean_df)] == [clean_text, clean_text, None]
    assert_passed_through(dicts(clean_df), *clashing_cols)


def test_clean_texts_bypass_large_findings_join(spark, as_if_large, monkeypatch):
    join_input_counts = []
    original_with_findings = decontamination.with_findings

    def spy_with_findings(rows, findings):
        join_input_counts.append(rows.count())
        return original_with_findings(rows, findings)

    monkeypatch.setattr(decontamination, "with_findings", spy_with_findings)
    texts = [make_unique_text(seed, 20) for seed in range(300)]
    benchmark = frame(spark, enumerate(texts[:10]), BENCHMARK_SCHEMA)
    clean_df = drop_contaminated(make_documents(spark, texts), benchmark)
    assert [row["text"] for row in dicts(clean_df)] == texts[10:]
    assert join_input_counts == [10]
