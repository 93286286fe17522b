"""Vectorized word tokenization and rolling hashes for batches of texts."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    build_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

WHITESPACE = b" \t\n\v\f\r"

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Words:
    """A batch of texts split into non-empty words on separator bytes. Null texts have no words.

    Words are indexed across the batch. Per-word arrays: ``starts`` and ``ends`` (byte offsets in
    ``data``), ``text`` (text index), ``place`` (position in that text) and ``remaining`` (words
    left in that text, inclusive). Per-text arrays: word ``counts`` and ``first`` word index.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.text_offsets = flatten_to_bytes(texts)
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(separators)] = False
        self._inside = is_word_byte[self.data]
        padded_mask = np.pad(self._inside, 1)
        prev_in_word = padded_mask[:-1]
        next_in_word = padded_mask[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)
        self.text = lengths_to_parent_indices(self.counts)
        self.place = np.arange(len(self)) - self.first[self.text]
        self.remaining = self.counts[self.text] - self.place

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        words = build_binary_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    def ids(self) -> np.ndarray:
        """Return each word's dictionary ID. IDs are only comparable within this batch."""
        return self._coded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab = self._coded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.ids()
        ]

    def characters(self) -> np.ndarray:
        """Return the length of each word in Unicode code points."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        word_indices = np.searchsorted(self.starts, continuation_offsets, "right") - 1
        return self.ends - self.starts - np.bincount(word_indices, minlength=len(self))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Join the words in each ``[start, end)`` span with spaces. Spans must be non-empty."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        buffer[is_word_byte] = self.data[self._inside]
        joined = buffer.tobytes()
        bounds = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        return (joined[start:end] for start, end in bounds)


class RollingHashes:
    """Karp-Rabin hashes modulo 2^64 over a sequence of hashed words.

    Prefix sums are precomputed, so hashing any window takes one subtraction and one multiplication.
    """

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        scaled = values.view(np.uint64) * np.cumprod(
            np.full(len(values), _HASH_BASE_INVERSE, np.uint64)
        )
        self._sums = np.cumulative_sum(scaled, include_initial=True)

    def at(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return the signed hashes of the windows that begin at ``starts``."""
        window_sums = self._sums[starts + window_size] - self._sums[starts]
        return (window_sums * self._powers[starts]).view(np.int64)
