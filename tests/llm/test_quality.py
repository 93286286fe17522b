"""Test repetition metrics against hand-computed values and a brute-force reference."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.quality import (
    RepetitionLimits,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import get_physical_plan


def reference_quality_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": sum(map(len, split_on_whitespace(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts, seen, all_dup_positions, later_dup_positions = (
            Counter(ngrams),
            set(),
            set(),
            set(),
        )
        for start, ngram in enumerate(ngrams):
            all_dup_positions.update(
                range(start, start + n) if counts[ngram] > 1 else ()
            )
            later_dup_positions.update(range(start, start + n) if ngram in seen else ())
            seen.add(ngram)
        if n < 5:
            max_dup_chars = max(
                [(count - 1) * len("".join(ngram)) for ngram, count in counts.items()]
                or [0]
            )
            metrics[f"top_{n}gram_share"] = min(max_dup_chars / max(word_chars, 1), 1)
        else:
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[pos]) for pos in later_dup_positions
            ) / max(word_chars, 1)
        if n == 5:
            metrics["n_repeat_words"] = len(all_dup_positions)
    return metrics


def test_all_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "bé ", "c#d\t", "\n", "\r\n", "| ", "a bé c#d a bé \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        make_unique_text(1, 40_000) + " " + make_unique_text(1, 50),
    ]
    for row, text in zip(
        dicts(evaluate_repetition(make_documents(spark, texts))), texts, strict=True
    ):
        expected = reference_quality_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        too_many_repeats = 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        assert row["base_failed"] == (expected["n_words"] < 10 or too_many_repeats)
        exceeds_limit = any(
            expected[name] > limit
            for name, limit in RepetitionLimits().shares().items()
        )
        assert row["kept"] == (not row["base_failed"] and not exceeds_limit)


def test_reports_failed_rule_for_each_repetition_type(spark):
    long_words = " ".join(letter * 40 for letter in "vwxyz")
    cases = {
        make_unique_text(1, 10): None,
        make_unique_text(1, 9): "n_words",
        f"{make_unique_text(1, 5)} {make_unique_text(2, 40)} {make_unique_text(1, 5)}": None,
        f"{make_unique_text(1, 5)} {make_unique_text(2, 39)} {make_unique_text(1, 5)}": "n_repeat_words",
        "\n".join(
            f"{make_unique_text(seed, 1)}\nadvertisement" for seed in range(9)
        ): "dup_line_share",
        " ".join(
            f"{make_unique_text(seed, 2)} buy now" for seed in range(9)
        ): "top_2gram_share",
        f"{long_words} {make_unique_text(1, 120)} {long_words}": "dup_5gram_share",
    }
    actual = dicts(evaluate_repetition(make_documents(spark, cases)))
    assert [row["failed_rule"] for row in actual] == list(cases.values())


def test_multi_megabyte_text_is_evaluated_without_truncation(spark):
    text = " ".join(map(str, range(900_000))) + " 0 1 2 3 4"
    (row,) = dicts(evaluate_repetition(make_documents(spark, [text])).drop("text"))
    assert (row["n_words"], row["n_repeat_words"], row["kept"]) == (900_005, 10, True)


def test_filter_preserves_edge_case_rows_and_clashing_columns_without_shuffle(spark):
    valid_text = make_unique_text(1, 30)
    docs = make_documents(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (None, valid_text),
            (2, None),
            (3, "a " * 30),
        ],
    )
    filtered_df = drop_repetitive(with_clashing_columns(docs, "kept", "n_words"))
    assert [row["doc_id"] for row in dicts(filtered_df)] == [1, 1, None]
    assert_passed_through(dicts(filtered_df), "kept", "n_words")
    plan = get_physical_plan(
        evaluate_repetition(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan
