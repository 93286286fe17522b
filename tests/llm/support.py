"""Synthetic text and document helpers for the corpus tests."""

import random
import re
import string

from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Edge cases such as empty text, whitespace-only text and non-ASCII whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ü\u00a0é 😀 \u2028 x\u0085y\x00z",
    "a\r\nb\r\na\r\n",
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(num_words)
    )


def make_documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from texts (IDs start at 0) or ``(doc_id, text, ...)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def with_clashing_columns(rows, *names: str):
    """Add the named columns plus one that needs quoting, each with its own name as its value."""
    return rows.select("*", *[F.lit(name).alias(name) for name in (*names, "odd.name")])


def assert_passed_through(rows: list[dict], *names: str) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in (*names, "odd.name")
    )


def fail_first_attempt(write_fn):
    """Wrap a task function so that its first attempt fails after writing its files."""

    def wrapper(*args, **kwargs):
        yield from write_fn(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    return wrapper


def dicts(rows) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id`` (or the first column) with nulls last."""
    records = rows.toArrow().to_pylist()
    sort_column = "doc_id" if "doc_id" in rows.columns else rows.columns[0]
    return sorted(
        records, key=lambda row: (row[sort_column] is None, row[sort_column] or 0)
    )
