"""Test the corpus jobs and pipeline on stored tables with edge-case rows and on empty tables."""

import hashlib
import inspect
import os
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table
from tests.llm.support import (
    assert_passed_through,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
)
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import reference_fingerprint
from tests.support import (
    JobResults,
    assert_same_rows,
    crash_before_publishing,
    run_sql_file,
    values,
)

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dirs):
    """Run all jobs concurrently up front and return a getter for a job's rows, sorted by ID."""
    job_results = JobResults(spark, JOBS, corpus_dirs)
    with ThreadPoolExecutor(4) as pool:
        pool.map(
            lambda job: [job_results.rows(job, dataset) for dataset in corpus_dirs],
            reversed(JOBS),
        )

    def get_sorted_rows(job: str, dataset: str = "odd") -> list[dict]:
        return sorted(
            job_results.rows(job, dataset), key=lambda row: next(iter(row.values()))
        )

    return get_sorted_rows


@pytest.fixture(scope="module")
def texts(spark, corpus_dirs):
    return [
        row["text"] or ""
        for row in dicts(read_table(spark, corpus_dirs["odd"], "documents"))
    ]


@pytest.mark.parametrize("name", JOBS)
def test_output_is_empty_only_for_empty_input(rows_of, name):
    assert rows_of(name) and rows_of(name, "empty") == []


@pytest.mark.parametrize("name", ["repeated_passages", "archive_round_trip"])
def test_result_matches_reference_sql(rows_of, corpus_dirs, name):
    assert_same_rows(rows_of(name), run_sql_file(corpus_dirs["odd"], name))


def test_shards_match_reference_sql(rows_of, corpus_dirs, texts):
    actual = rows_of("balanced_shards")
    expected = run_sql_file(corpus_dirs["odd"], "shard_places")
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert [row["text_crc32"] for row in actual] == [
        zlib.crc32(text.encode()) for text in texts
    ]


def test_token_checksums_match_full_text_encoding(rows_of, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    start = 0
    for row, text in zip(rows_of("token_round_trip"), texts, strict=True):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(ids)
        start += len(ids)


def test_fingerprints_are_unsigned_hex(rows_of, texts):
    actual = [row["fingerprint"] for row in rows_of("near_duplicates")]
    assert actual == [f"{reference_fingerprint(text):016x}" for text in texts]


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, rows_of, corpus_dirs, texts
):
    items = values(read_table(spark, corpus_dirs["odd"], "benchmark").dropna(), "text")

    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    expected_flags = [
        any(normalize(item) in text for item in items) for text in map(normalize, texts)
    ]
    assert [
        row["contaminated"] for row in rows_of("benchmark_contamination")
    ] == expected_flags
    assert any(expected_flags)


def test_pii_spans_are_sorted_by_start_offset(rows_of, texts):
    actual = rows_of("personal_data_spans")
    for row, text in zip(actual, texts, strict=True):
        spans = sorted(reference_spans(text), key=lambda span: span[0])
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert row["n_email"] == sum(kind == "email" for *_, kind in spans)
    assert any(row["spans"] for row in actual)


def test_page_labels_propagate_to_hosts(spark, rows_of, corpus_dirs):
    actual = rows_of("url_verdicts")
    assert len(actual) == read_table(spark, corpus_dirs["odd"], "pages").count()
    assert len({row["bad_rate"] for row in actual}) > 3


def test_resumed_pipeline_skips_completed_stages(warehouse, corpus_dirs, monkeypatch):
    stages = [
        (name, lambda spark, docs, _: docs.filter("doc_id < 9"))
        for name in ("one", "two")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with crash_before_publishing("two"):
        corpus_pipeline.run(warehouse.spark, corpus_dirs["odd"], warehouse.root)
    corpus_pipeline.run(warehouse.spark, corpus_dirs["odd"], warehouse.root)
    assert [warehouse.version(name) for name, _ in stages] == [1, 1]


def test_each_stage_transforms_previous_stage_output(spark, corpus_dirs):
    item = read_table(spark, corpus_dirs["odd"], "benchmark").dropna().first().text
    rows = [(n, make_unique_text(n, 900), "en", "src0") for n in range(1, 9)]
    rows += [
        (None, make_unique_text(0, 30), None, None),
        (9, make_unique_text(9, 30), "de", "src15"),
        rows[0],
    ]
    rows += [
        (20, None),
        (21, "spam " * 50),
        (22, f"{rows[1][1]} more"),
        (23, f"Quiz: {item}"),
    ]
    clashing_cols = ("kept", "fingerprint", "contaminated", "epoch", "count")
    docs = with_clashing_columns(make_documents(spark, rows), *clashing_cols)
    ids_by_stage, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dirs["odd"]))
        ids_by_stage.append(values(docs, "doc_id"))
    clean_ids = [*range(1, 10)]
    assert ids_by_stage[:3] == [
        [1, *clean_ids, 22, 23, None],
        [*clean_ids, 23, None],
        [*clean_ids, None],
    ]
    assert (
        ids_by_stage[3] == ids_by_stage[4]
        and ids_by_stage[3].count(9) == 2
        and set(ids_by_stage[3]) <= {*clean_ids, None}
    )
    assert len(set(values(docs, "shard", "slot"))) == len(ids_by_stage[4])
    assert_passed_through(dicts(docs), *clashing_cols)
