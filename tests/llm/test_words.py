"""Tests for word tokenization and rolling hashes against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import chunk_by_size
from tallyhouse.llm.words import RollingHashes, Words
from tests.llm.support import split_on_whitespace


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab é😀\t\n\u00a0"), min_size=1))
def test_tokenization_matches_regex_reference(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    indices = np.arange(len(words))
    assert [word.decode() for word in words.phrases(indices, indices + 1)] == expected
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.characters().tolist() == [len(word) for word in expected]


def test_window_hashes_match_iff_words_match():
    text = "a b a b a c a b a b b a"
    hashes = (
        RollingHashes(Words(pa.array([text])).hashes()).at(np.arange(10), 3).tolist()
    )
    windows = [tuple(text.split()[start : start + 3]) for start in range(10)]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_chunks_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 3, 50, 1, 1, 9, 0, 4])
    chunks = list(chunk_by_size(sizes, 10))
    assert [index for chunk in chunks for index in range(8)[chunk]] == list(range(8))
    assert all(sizes[chunk][:-1].sum() < 10 for chunk in chunks)
