"""Tests for web archive round trips, third-party packages and synthetic corruption."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tallyhouse.llm import web_archives
from tallyhouse.llm.warc_records import read_record
from tallyhouse.llm.web_archives import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallyhouse.llm.zip_directory import ArchiveError, list_members, read_member
from tests.llm.support import dicts, fail_first_attempt, with_clashing_columns
from tests.support import frame, values

CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, either_size
):
    large_html, small_html = "é" * 500, "x" * 999
    format_markers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
    rows = [
        (page_id, "http://example.org/a", large_html)
        for page_id in (*range(40), 39, None)
    ]
    rows += [
        (-1, None, None),
        (50, "http://example.org/é \r\nX: y", format_markers),
        (51, "", ""),
    ]
    rows += [
        (52, "a", small_html),
        (53, "b", small_html),
        (None, "c", "<p>" * 2_000_000),
    ]
    pages_df = frame(spark, rows, "page_id long, url string, html string").repartition(
        3
    )
    pages_df = with_clashing_columns(pages_df, "digest", "payload", "original")
    write_archives(pages_df, str(tmp_path), CAPTURED_AT, records_per_package=10)

    records_df = read_records(read_index(list_archives(spark, str(tmp_path))))
    actual = dicts(resolve_revisits(records_df, "payload"))
    columns = ("page_id", "payload", "record_type", "refers_to")
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        (page_id, (html or "").encode())
        + (
            ("revisit", 39)
            if html == large_html and page_id != 39
            else ("response", None)
        )
        for page_id, _, html in rows
    )
    assert {"about:blank", "http://example.org/%C3%A9%20%0D%0AX:%20y"} <= {
        r["url"] for r in actual
    }

    warc_bytes = b""
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            warc_bytes += gzip.decompress(package.read("archive/data.warc.gz"))
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    assert warc_bytes.count(large_html.encode()) == 2


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        web_archives,
        "_write_packages",
        fail_first_attempt(web_archives._write_packages),
    )
    pages_df = spark.range(0, 4, numPartitions=2).selectExpr(
        "id AS page_id", "'' url", "'' html"
    )
    write_archives(pages_df, str(tmp_path), CAPTURED_AT)
    records_df = read_records(read_index(list_archives(spark, str(tmp_path))))
    assert len(list(tmp_path.glob("*.wacz"))) == 4
    assert values(records_df, "page_id") == [0, 1, 2, 3]


def make_warc_record(body: bytes) -> bytes:
    digest = hashlib.sha1(body).hexdigest()
    headers = f"WARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return (
        f"WARC/1.0\r\n{headers}content-length: {len(body)}\r\n\r\n".encode()
        + body
        + b"\r\n\r\n"
    )


def make_third_party_package(warc_compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a WACZ of two WARCs with gaps between records and differently compressed indexes."""
    buffer, indexes = io.BytesIO(), {}
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, encode in {"ä.warc": bytes, "b.warc.gz": gzip.compress}.items():
            content, indexes[name] = b"", []
            for i in range(3):
                record = encode(make_warc_record(f"{name} {i}".encode()))
                entry = {
                    "filename": name,
                    "offset": str(len(content)),
                    "length": len(record),
                }
                line = f"key 20250102000000 {json.dumps(entry | {'url': str(i)})}\n"
                indexes[name].append(line.encode())
                content += record + b"not indexed"
            package.writestr(f"archive/{name}", content, warc_compression)
        package.writestr(
            "indexes/a.cdxj", b"".join(indexes["ä.warc"]), zipfile.ZIP_DEFLATED
        )
        package.writestr(
            "indexes/b.cdx.gz", b"".join(map(gzip.compress, indexes["b.warc.gz"]))
        )
    return buffer.getvalue()


def read_package_index(spark, path, package: bytes):
    path.write_bytes(package)
    return read_index(frame(spark, [(str(path),)], "archive string"))


@pytest.mark.parametrize("zip64_from", [0, 400, 2**31 - 1])
def test_reads_selected_records_from_third_party_package(
    spark, tmp_path, monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    package = make_third_party_package()
    assert (b"PK\x06\x06" in package) == (zip64_from < 1000)
    index_df = read_package_index(spark, tmp_path / "other.wacz", package)
    expected = [
        f"{name} {n}".encode() for name in ("b.warc.gz", "ä.warc") for n in (0, 2)
    ]
    assert values(read_records(index_df.filter("url <> '1'")), "payload") == expected


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(2**32 + 5)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"content")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as archive:
        (member,) = list_members(archive)
        assert member.header_offset == 2**32 + 5
        assert b"".join(read_member(archive, member)) == b"content"


def test_rejects_deflated_warc_member(spark, tmp_path):
    with pytest.raises(Exception, match="has no stored"):
        read_package_index(
            spark,
            tmp_path / "other.wacz",
            make_third_party_package(zipfile.ZIP_DEFLATED),
        ).collect()


@pytest.mark.parametrize("kept", [slice(0), slice(10), slice(-60), slice(7, None)])
def test_rejects_truncated_package(kept):
    with pytest.raises(ArchiveError):
        list_members(pa.BufferReader(make_third_party_package()[kept]))


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record(b"body").replace(b"body", b"bodx"),
        make_warc_record(b"body")[:-6],
        make_warc_record(b"body")[1:],
        gzip.compress(make_warc_record(b"body"), mtime=0)[:-3],
    ],
    ids=["changed", "cut", "shifted", "cut gzip"],
)
def test_rejects_corrupt_record(damaged):
    with pytest.raises(ArchiveError):
        read_record(damaged)
