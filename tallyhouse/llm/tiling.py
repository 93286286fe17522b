"""Greedy string tiling of two token sequences with running Karp-Rabin matching.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, expand_spans
from tallyhouse.llm.words import RollingHashes

# Placeholder for a run of tokens that aren't part of any tile.
GAP_TOKEN = 0


class Tile(NamedTuple):
    """A run of tokens that matches between the item and the text and overlaps no other tile."""

    item_start: int
    text_start: int
    length: int


class IndexedText:
    """A text indexed by window hash, so tiling an item only processes the regions they share."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        self._tokens = np.append(tokens, GAP_TOKEN)
        self._min_match = min_match
        seeds = self._seeds_of(tokens)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles_of(self, item: np.ndarray) -> list[Tile]:
        """Return the same tiles as :func:`greedy_string_tiling` on the item and the full text."""
        seeds = np.unique(self._seeds_of(item))
        lo, hi = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        starts = self._starts[expand_spans(lo, hi - lo)]
        matched_positions = np.unique(starts[:, None] + np.arange(self._min_match))
        retained_positions = np.union1d(matched_positions, matched_positions + 1)
        reduced_text = np.where(
            np.isin(retained_positions, matched_positions),
            self._tokens[retained_positions],
            GAP_TOKEN,
        )
        tiles = greedy_string_tiling(item, reduced_text, self._min_match)
        return [
            tile._replace(text_start=int(retained_positions[tile.text_start]))
            for tile in tiles
        ]

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.arange(len(tokens) - self._min_match + 1)
        return RollingHashes(tokens).at(starts, self._min_match)


class _TokenSequence:
    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHashes(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of windows with no marked tokens."""
        marked_prefix_sum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sum[length:] == marked_prefix_sum[:-length]
        )
        return starts, self._hashes.at(starts, length)

    def is_free(self, starts: np.ndarray | int, length: int) -> np.ndarray:
        """Return whether each window is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the window.
        """
        return ~(self.marked[starts] | self.marked[starts + length - 1])


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_match``.

    Tokens are 64-bit hashes. Ties are broken by earliest position in the item, then in the text.
    The longest run's length is found by binary search, which avoids enumerating all pairs of
    matching windows. Two repetitive sequences can have a very large number of such pairs.
    """
    sequences = (_TokenSequence(item), _TokenSequence(text))
    tiles = []

    def has_no_match(length: int) -> bool:
        return next(_find_matching_windows(*sequences, length), None) is None

    lengths = range(min_match, min(len(item), len(text)) + 1)
    while lengths and not has_no_match(min_match):
        longest = lengths[bisect_left(lengths, True, lo=1, key=has_no_match) - 1]
        tiles += _mark_tiles(*sequences, longest)
        lengths = range(min_match, longest)
    return tiles


def _find_matching_windows(
    item: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(item_start, text_starts)`` for each unmarked item window with a hash match."""
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    order = text_hashes.argsort(kind="stable")
    text_starts = text_starts[order]
    text_hashes = text_hashes[order]
    lo = text_hashes.searchsorted(item_hashes, "left")
    hi = text_hashes.searchsorted(item_hashes, "right")
    for window_idx in np.flatnonzero(lo < hi):
        yield int(item_starts[window_idx]), text_starts[lo[window_idx] : hi[window_idx]]


def _mark_tiles(item: _TokenSequence, text: _TokenSequence, length: int) -> list[Tile]:
    """Mark and return tiles of the longest match ``length``, verifying each token by token."""
    tiles = []
    for item_start, text_starts in _find_matching_windows(item, text, length):
        if not item.is_free(item_start, length):
            continue
        for text_start in text_starts[text.is_free(text_starts, length)]:
            item_span = slice(item_start, item_start + length)
            text_span = slice(text_start, text_start + length)
            if np.array_equal(item.tokens[item_span], text.tokens[text_span]):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(item_start, int(text_start), length))
                break
    return tiles
