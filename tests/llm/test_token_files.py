"""Test token files against a reference that tokenizes each text in full."""

import json
import os
import random
import shutil
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallyhouse.llm import encoding
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.task_files import read_manifest
from tallyhouse.llm.token_files import load_part, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    dicts,
    make_documents,
    make_unique_text,
    with_clashing_columns,
)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer_file: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 30_000)
    rng = random.Random(1)
    fragments = [
        *" \n \n\t\r\x1c\x7f\u0085\u00a0\u1680\u2003\u2028\u3000",
        *"aé.1'語😀",
        "'s",
        "The",
    ]
    fragments.append("<|endoftext|>")
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"), "<u2")
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array([*texts, None]))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(tokenizer_path(name), [*texts, None])


def test_special_token_literal_can_be_encoded_as_plain_text():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    for as_text in (False, True):
        ids, _ = Encoder(tokenizer_json, "<u2", as_text).encode(
            pa.array(["a <|endoftext|> b"])
        )
        assert (50256 in ids) != as_text


def test_edge_case_rows_round_trip_as_contiguous_token_sequence(spark, tmp_path):
    same_id_texts = sorted(
        ["again", "again", "later"], key=lambda text: xxh64_intdigest(text, 42) ^ 2**63
    )
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, text) for text in same_id_texts],
    ]
    rows += [
        (8, "very long " * 150_000),
        *[(2**40 + n, make_unique_text(n, n)) for n in range(60)],
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows[::-1]), "name", "base", "ids"
    )
    output_dir = f"file:{tmp_path}/with space"
    write_token_files(docs, output_dir, tokenizer_path(), end_id=0, part_bytes=200_000)
    expected = [
        [*ids, 0]
        for ids in reference_token_ids(tokenizer_path(), [text for _, text in rows])
    ]

    parts = dicts(read_manifest(spark, output_dir))
    files = [tmp_path / "with space" / f"{part['name']}.bin" for part in parts]
    all_token_ids = np.concatenate([np.memmap(file, "<u2", "r") for file in files])
    assert len(parts) > 4 and all_token_ids.tolist() == [
        token for ids in expected for token in ids
    ]
    ids, offsets, _ = load_part(output_dir, parts[0]["name"], parts[0]["dtype"])
    assert (
        offsets.dtype == "<u8" and ids[offsets[0] : offsets[1]].tolist() == expected[0]
    )

    shutil.copy(files[0], files[0].with_name("part-000000-of-a-lost-executor.bin"))
    actual = sorted(
        dicts(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row["ids"] for row in actual] == expected
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(map(len, expected))
    )

    files[1].write_bytes(files[1].read_bytes()[:-2])
    with pytest.raises(Exception, match="don't agree with the manifest"):
        read_token_files(spark, output_dir).collect()


def test_duplicate_rows_are_distributed_across_part_files(spark, tmp_path):
    rows = [(1, "first"), *[(2, "one and the same row")] * 900, (3, "last")]
    output_dir = str(tmp_path / "ids")
    write_token_files(
        make_documents(spark, rows, partitions=12),
        output_dir,
        tokenizer_path(),
        end_id=0,
    )
    assert max(part["n_docs"] for part in dicts(read_manifest(spark, output_dir))) < 450
    actual = sorted(
        dicts(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    expected = reference_token_ids(tokenizer_path(), [text for _, text in rows])
    assert [row["ids"] for row in actual] == [[*ids, 0] for ids in expected]


def test_uses_uint32_when_token_ids_exceed_uint16(spark, tmp_path):
    model = {"type": "WordLevel", "vocab": {"a": 1, "b": 70_000}, "unk_token": "a"}
    tokenizer_file = tmp_path / "tokenizer.json"
    tokenizer_file.write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "Whitespace"}})
    )
    write_token_files(
        make_documents(spark, ["b a"]),
        str(tmp_path / "ids"),
        str(tokenizer_file),
        end_id=5,
    )
    (row,) = dicts(read_token_files(spark, str(tmp_path / "ids"), packed=True))
    assert np.frombuffer(row["ids"], "<u4").tolist() == [70_000, 1, 5]
