"""Quality filters that reject highly repetitive texts.

The metrics and default limits follow Rae et al., "Scaling Language Models: Methods, Analysis &
Insights from Training Gopher" (2021), appendix A.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.arrays import (
    encode_utf8,
    span_coverage_mask,
    flatten_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from tallyhouse.llm.frames import apply_text_udf
from tallyhouse.llm.words import RollingHashes, Words
from tallyhouse.operators.columns import first_match

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filters.

    A share is the fraction of a text's word characters in repeats, excluding first occurrences.
    ``top_grams`` limits the share of the single n-gram whose repeats cover the most characters;
    ``duplicate_grams`` limits the share of all repeated n-grams of a given length. Short n-grams
    recur in any long text, so only ``top_grams`` is meaningful for them.
    """

    min_words: int = 10
    repeat_words_percent: int = 20
    duplicate_lines: float = 0.2
    top_grams: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.2, 3: 0.18, 4: 0.16}
    )
    duplicate_grams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.1}
    )

    def shares(self) -> dict[str, float]:
        """Return the limit for each share metric, keyed by column name."""
        return {
            "dup_line_share": self.duplicate_lines,
            **{
                f"top_{n}gram_share": limit
                for n, limit in sorted(self.top_grams.items())
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in sorted(self.duplicate_grams.items())
            },
        }


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add count and share metrics, ``base_failed``, the first ``failed_rule``, and ``kept``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in any 5-gram that occurs more than once.
    ``base_failed`` is true if there are too few words or too many of those repeated words.

    Each row is evaluated independently and in full, without a shuffle, so ids, duplicates and
    empty input need no special handling. Null or empty text has no words and fails. Limits are
    inclusive. Input columns pass through unless overwritten by an output column of the same name.
    """
    metrics = _metrics_column(limits)
    base_rules = _base_rules(metrics, limits)
    failed_rule = _first_failed_rule(metrics, limits)
    return docs.withColumns(
        {
            **{name: metrics[name] for name in (*COUNT_COLUMNS, *limits.shares())},
            "base_failed": first_match(base_rules).isNotNull(),
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, with the input columns unchanged."""
    return docs.filter(_first_failed_rule(_metrics_column(limits), limits).isNull())


def _base_rules(metrics: Column, limits: RepetitionLimits) -> dict[str, Column]:
    n_words = metrics["n_words"]
    n_repeat_words = metrics["n_repeat_words"]
    return {
        "n_words": n_words < limits.min_words,
        "n_repeat_words": 100 * n_repeat_words > limits.repeat_words_percent * n_words,
    }


def _first_failed_rule(metrics: Column, limits: RepetitionLimits) -> Column:
    share_rules = {
        name: metrics[name] > limit for name, limit in limits.shares().items()
    }
    return first_match(_base_rules(metrics, limits) | share_rules)


def _metrics_column(limits: RepetitionLimits) -> Column:
    fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in limits.shares()
    ]
    return apply_text_udf(partial(_compute_metrics, limits=limits), ", ".join(fields))


def _compute_metrics(texts: pa.Array, limits: RepetitionLimits) -> pa.Array:
    words = Words(texts)
    word_lengths = words.characters()
    char_offsets = lengths_to_offsets(word_lengths)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(_SYMBOLS))[words.data]
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
    }
    metrics["n_dup_lines"], metrics["dup_line_share"] = _count_duplicate_lines(
        texts, words, word_lengths
    )
    lengths = {_REPEAT_WINDOW, *limits.top_grams, *limits.duplicate_grams}
    for n, starts, is_repeat, occurrences in _find_repeated_ngrams(words, lengths):
        if n == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = words.sum_by_text(
                span_coverage_mask(starts, starts + n, len(words))
            )
        if n in limits.top_grams:
            max_repeat_chars = metrics[f"top_{n}gram_share"] = np.zeros(
                len(texts), np.int64
            )
            repeat_chars = (occurrences - 1) * (
                char_offsets[starts + n] - char_offsets[starts]
            )
            np.maximum.at(max_repeat_chars, words.text[starts], repeat_chars)
        if n in limits.duplicate_grams:
            repeat_mask = span_coverage_mask(
                starts[is_repeat], starts[is_repeat] + n, len(words)
            )
            metrics[f"dup_{n}gram_share"] = words.sum_by_text(
                word_lengths * repeat_mask
            )
    total_chars = np.maximum(metrics["word_chars"], 1)
    shares = {
        name: np.minimum(metrics[name] / total_chars, 1.0) for name in limits.shares()
    }
    return build_struct_array(
        **{name: metrics[name] for name in COUNT_COLUMNS}, **shares
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes in order of first appearance, and a mask of previously seen keys."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _find_repeated_ngrams(
    words: Words, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, is_repeat, occurrences)`` per length for n-grams that recur in a text.

    An n-gram can only recur if its prefix does, so each length checks only the start positions
    that matched at the previous length.
    """
    text_salts = np.random.default_rng(0).integers(
        2**64, size=len(words.counts), dtype=np.uint64
    )
    rolling_hashes = RollingHashes(words.hashes())
    starts = np.arange(len(words))
    for n in sorted(lengths):
        starts = starts[words.remaining[starts] >= n]
        hashes = (
            rolling_hashes.at(starts, n).view(np.uint64)
            ^ text_salts[words.text[starts]]
        )
        codes, is_repeat = _factorize_keys(hashes)
        occurrences = np.bincount(codes)[codes]
        is_recurring = occurrences > 1
        starts = starts[is_recurring]
        yield n, starts, is_repeat[is_recurring], occurrences[is_recurring]


def _count_duplicate_lines(
    texts: pa.Array, words: Words, word_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that repeat an earlier line, and their word characters."""
    lines, text_index = flatten_list_array(pc.split_pattern(encode_utf8(texts), "\n"))
    _, is_repeat = _factorize_keys(
        text_index * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    line_index = words.text + np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    repeat_mask = is_repeat[line_index]
    is_line_start = np.diff(line_index, prepend=-1) > 0
    return words.sum_by_text(repeat_mask & is_line_start), words.sum_by_text(
        word_lengths * repeat_mask
    )
