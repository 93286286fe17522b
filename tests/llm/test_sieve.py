"""Test that the Bloom filter split has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sieve import split_by_bloom_filter
from tests.llm.support import (
    assert_passed_through,
    dicts,
    make_documents,
    with_clashing_columns,
)
from tests.support import frame, get_physical_plan


@pytest.mark.parametrize("words, most_suspects", [(2**21, 202), (64, 260), (1, 2002)])
def test_split_preserves_all_rows_without_false_negatives(spark, words, most_suspects):
    texts = [None, None, *map(str, range(2000))]
    known_keys = {None, *texts[2::10]}
    docs = with_clashing_columns(make_documents(spark, texts), "_hash", "_bits")
    keys_df = frame(spark, zip(known_keys), "key string")
    unmatched, candidates = map(
        dicts, split_by_bloom_filter(docs, F.col("text"), keys_df, words)
    )
    assert sorted(row["doc_id"] for row in unmatched + candidates) == list(
        range(len(texts))
    )
    assert known_keys.isdisjoint(row["text"] for row in unmatched)
    assert len(candidates) <= most_suspects
    assert_passed_through(unmatched + candidates, "_hash", "_bits")


def test_empty_key_set_yields_no_candidates_and_no_shuffle(spark, as_if_large):
    unmatched_df, candidates_df = split_by_bloom_filter(
        spark.range(50), F.col("id"), spark.range(0)
    )
    assert (unmatched_df.count(), candidates_df.count()) == (50, 0)
    assert "hashpartitioning" not in get_physical_plan(
        unmatched_df.union(candidates_df)
    )
