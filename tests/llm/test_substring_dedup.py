"""Test seed-and-extend substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.substring_dedup import MatchLengths, find_repeats, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import values


def reference_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return a sorted list of (doc ID, original word count, retained words), one per row."""
    rows = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    windows = [
        [
            (tuple(words[pos : pos + window_size]), (doc_id, pos))
            for pos in range(len(words) - window_size + 1)
        ]
        for doc_id, words in rows
    ]
    first_occurrence = dict(
        sorted(
            (window for doc_windows in windows for window in doc_windows), reverse=True
        )
    )
    results = []
    for (doc_id, words), doc_windows in zip(rows, windows):
        duplicate_starts = [
            location[1]
            for ngram, location in doc_windows
            if first_occurrence[ngram] < location
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, len(words), retained_words))
    return sorted(results)


@pytest.mark.parametrize(
    "lengths", [MatchLengths(), MatchLengths(7, 2), MatchLengths(9, 9)], ids=str
)
def test_remove_repeats_matches_reference(spark, lengths):
    rng = random.Random(2)
    words = make_unique_text(1, 300).split()
    texts = [*EDGE_CASE_TEXTS, "same " * 200, "tick tock\n" * 50]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(150))) for _ in range(40)]
    for _ in range(30):
        words[rng.randrange(300)] = make_unique_text(rng.random(), 1)
        start = rng.randrange(250)
        texts.append(" \t".join(words[start : start + rng.randrange(15, 200)]))
    rows = [(rng.randrange(-40, 200) * 2**33, text) for text in texts]
    rows += rows[10:50:4]
    output_rows = dicts(remove_repeats(make_documents(spark, rows), lengths))
    actual = sorted(
        (row["doc_id"], row["n_words"], split_on_whitespace(row["text"]))
        for row in output_rows
    )
    assert actual == reference_substring_dedup(rows, lengths.window)
    for row in output_rows:
        total_span_length = sum(span["end"] - span["start"] for span in row["removed"])
        assert (
            row["n_removed"]
            == total_span_length
            == row["n_words"] - len(split_on_whitespace(row["text"]))
        )


def test_repeats_are_maximal_and_reference_first_occurrence(spark, as_if_large):
    passage = make_unique_text(0, 500)
    short_passage = make_unique_text(1, 19)
    texts = [
        f"{make_unique_text(2, 60_000)} {passage} {short_passage}",
        f"{short_passage} {make_unique_text(3, 5)}",
    ]
    texts += [
        f"{make_unique_text(seed, 3)} {passage} {make_unique_text(-seed - 0.5, 3)}"
        for seed in range(10, 110)
    ]
    repeats = values(find_repeats(make_documents(spark, texts)).drop("text_hash"))
    assert repeats == [(doc_id, 3, 503, 0, 60_000) for doc_id in range(2, 102)]


def test_texts_with_same_id_and_prefix_match_reference(spark, as_if_large):
    rng = random.Random(3)
    lengths = MatchLengths(6, 2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(150)]
    rows = [(rng.randrange(2), text) for text in texts]
    output_rows = dicts(remove_repeats(make_documents(spark, rows), lengths))
    actual = sorted(
        (row["doc_id"], row["n_words"], split_on_whitespace(row["text"]))
        for row in output_rows
    )
    assert actual == reference_substring_dedup(rows, lengths.window)


def test_duplicate_and_null_ids_do_not_skew_partitions(spark, as_if_large):
    passage = make_unique_text(0, 30)
    rows = [(0, passage), *[(1, passage)] * 60, *[(None, passage)] * 60]
    rows += [(2, f"{make_unique_text(seed, 5)} {passage}") for seed in range(1, 61)]
    deduped_df = remove_repeats(make_documents(spark, rows, partitions=12))
    partition_counts = deduped_df.groupBy(
        "doc_id", "n_removed", F.spark_partition_id()
    ).count()
    actual = dicts(
        partition_counts.groupBy("doc_id", "n_removed").agg(
            F.max("count").alias("most")
        )
    )
    removed_counts = [(row["doc_id"], row["n_removed"]) for row in actual]
    assert removed_counts == [(0, 0), (1, 30), (2, 30), (None, 0)]
    assert all(row["most"] <= 40 for row in actual)


def test_remove_repeats_preserves_surrounding_text_and_other_columns(spark):
    passage = make_unique_text(0, 20)
    rows = [
        (None, passage),
        (1, passage),
        (2, f" Héad\n\n{passage}\n tail  end\n"),
        (3, None),
    ]
    clashing_cols = (
        "start",
        "anchor",
        "source_id",
        "text_hash",
        "variant",
        "count",
        "_key",
        "_repeats",
    )
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (4, passage)]), *clashing_cols, "n_words"
    )
    actual = dicts(remove_repeats(docs))
    assert [row["text"] for row in actual] == [
        passage,
        " Héad\n\ntail  end\n",
        None,
        "",
        passage,
    ]
    assert [row["n_words"] for row in actual] == [20, 23, 0, 20, 20]
    assert_passed_through(actual, *clashing_cols)
