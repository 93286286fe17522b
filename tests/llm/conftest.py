"""Test data fixtures for the corpus jobs."""

import pyarrow
import pyarrow.parquet
import pytest

from tests.llm.support import EDGE_CASE_TEXTS

_LONG_PAGE = "<p>" + "é" * 600


@pytest.fixture(scope="session")
def corpus_dirs(data_root, tmp_path_factory):
    """Write two variants of the smallest corpus: one with edge-case rows added and one empty."""
    edge_case_rows = {
        "documents": [
            {"doc_id": -index, "text": text}
            for index, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "pages": [
            {"page_id": -index, "html": html}
            for index, html in enumerate(
                [None, "", _LONG_PAGE, _LONG_PAGE, _LONG_PAGE], 1
            )
        ],
        "labels": [{"doc_id": -1}],
        "benchmark": [{"item_id": -1}],
    }
    output_dirs = {
        name: tmp_path_factory.mktemp(f"{name}-corpus") for name in ("odd", "empty")
    }
    for name, rows in edge_case_rows.items():
        table = pyarrow.parquet.read_table(data_root / "sf0.001" / f"{name}.parquet")
        table = pyarrow.concat_tables(
            [table, pyarrow.Table.from_pylist(rows, table.schema)]
        )
        pyarrow.parquet.write_table(table, output_dirs["odd"] / f"{name}.parquet")
        pyarrow.parquet.write_table(table[:0], output_dirs["empty"] / f"{name}.parquet")
    return {name: str(path) for name, path in output_dirs.items()}
