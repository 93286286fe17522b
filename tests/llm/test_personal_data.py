"""Test fixed-format PII detection against reference regexes and bootstrapping on synthetic data.

All addresses and numbers in these tests are fictitious.
"""

import random
import re

import pytest

from tallyhouse.llm.identifiers import find_candidate_spans, find_fixed_format_spans
from tallyhouse.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
)


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_weighted) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_fixed_format_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(3), set()
    fragments = [
        *"@@..+- (a😀٣",
        "a.b",
        "1.",
        "25.",
        "256",
        "0007",
        "+49",
        "4242",
        "42424242",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert list(find_fixed_format_spans(text)) == (
            expected := reference_spans(text)
        ), text
        seen_kinds.update(kind for *_, kind in expected)
    assert len(seen_kinds) == 4


@pytest.mark.parametrize(
    "piece", [*"a1(@", "1 ", "1.", "1-", "1)", "(1", "+1 ", "a@b.c"]
)
def test_repetitive_input_is_scanned_in_linear_time(piece):
    text = piece * 200_000 + "x@"
    assert (
        len(list(find_candidate_spans(text, list(find_fixed_format_spans(text))))) <= 1
    )


def make_texts_with_pii() -> list[str]:
    """Build texts where seed phones bootstrap "ring", whose local numbers bootstrap the unseeded "fax" context."""
    texts = [
        f"{make_unique_text(n, 3)} ring +1 202 555 {n:04d} {make_unique_text(n + 0.5, 2)}"
        for n in range(150)
    ]
    texts += [
        f"{make_unique_text(n, 2)} {word} 555-{n:04d}"
        for n in range(25)
        for word in ("ring", "fax")
    ]
    texts += [f"{make_unique_text(n, 2)} order 2024-{n:05d}" for n in range(60)]
    return [
        *texts,
        *["order +1 202 555 0000"] * 300,
        "my fax (020) 7946 0958, order 2024-99999",
    ]


@pytest.mark.parametrize("iterations, expected", [(1, []), (3, ["(020) 7946 0958"])])
def test_bootstrapping_learns_new_patterns_across_iterations(
    spark, iterations, expected
):
    result_df = find_personal_data(
        make_documents(spark, make_texts_with_pii()),
        BootstrapConfig(iterations=iterations),
    )
    identifiers = [
        [
            row["text"][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "identifier"
        ]
        for row in dicts(result_df)
    ]
    assert identifiers[150] == ["555-0000"]
    assert identifiers[-1] == expected
    assert not any(identifiers[200:-1])


def test_redaction_of_edge_case_rows_depends_only_on_text(spark, as_if_large):
    text = "😀 a@example.org, 10.0.0.1@example.org and 4242 4242 4242 4242."
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, "clean"),
        (2, "x " * 1_500_000 + text),
    ]
    rows += [(3, edge_case) for edge_case in EDGE_CASE_TEXTS]
    clashing_cols = ("spans", "kind", "start", "_text_key", "_salt")
    actual = dicts(
        redact_personal_data(
            with_clashing_columns(make_documents(spark, rows), *clashing_cols)
        )
    )
    redacted = "😀 [email], [email] and [card]."
    expected = [
        (doc_id, doc_text and doc_text.replace(text, redacted))
        for doc_id, doc_text in rows
    ]
    assert sorted(str((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(str, expected)
    )
    assert_passed_through(actual, *clashing_cols)
