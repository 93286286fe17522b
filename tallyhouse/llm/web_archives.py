"""Write pages to WACZ web archives and read them by byte range without extracting the ZIP.

A package contains WARC files under ``archive/`` and CDXJ indexes under ``indexes/``. The WARC files
are stored without ZIP compression, so a record's index offset plus its ZIP member's offset gives
its position in the package. Reading has two stages, so Spark can filter and repartition in between:
load the index rows from the packages, then fetch the records they point to.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.task_files import (
    create,
    make_task_file_name,
    open_random_access,
    read_manifest,
    write_manifest,
)
from tallyhouse.llm.warc_records import read_record, target_uri, write_record
from tallyhouse.llm.zip_directory import (
    STORED,
    ArchiveError,
    content_offset,
    list_members,
    read_member,
)
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

_WARC = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGES = "pages/pages.jsonl"
_INDEX_EXTENSIONS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_RECORDS_PER_PACKAGE = 100_000
_BYTES_PER_TASK = 2**25
_BYTES_PER_READ = 2**21
_ROWS_PER_BATCH = 500

_INDEX_ENTRY_SCHEMA = {
    "archive": "string",
    "offset": "long",
    "length": "long",
    "url": "string",
    "mime": "string",
}
_RECORD_SCHEMA = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_id": "string",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    records_per_package: int = _RECORDS_PER_PACKAGE,
) -> None:
    """Write WACZ packages to ``folder``, one record per page with UTF-8 ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` gets the response record, and the others get revisit records that refer to it.

    Null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. URLs are
    percent-encoded to be header-safe. Null IDs are preserved and sort lowest. Duplicate rows
    produce duplicate records, and empty input produces no packages. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.concat(F.lit("sha256:"), F.sha2(payload, 256))
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), digest.alias("digest")
    )
    duplicates_df = materialize(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter("count > 1")
    )
    is_not_original = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records_df = lookup_join(
        hashed_df, duplicates_df.drop("count"), "digest", counts=duplicates_df
    )
    records_df = records_df.withColumn(
        "original", F.when(is_not_original, F.col("original"))
    )
    write_partition = partial(_write_packages, folder, captured_at, records_per_package)
    write_manifest(
        records_df.mapInArrow(write_partition, "name string, n_records long"), folder
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` path of each package :func:`write_archives` committed to a folder."""
    path = F.concat(F.lit(f"{folder}/"), "name")
    return read_manifest(spark, folder).select(path.alias("archive"))


def read_index(archives_df: DataFrame) -> DataFrame:
    """Return ``archive``, ``offset``, ``length``, ``url`` and ``mime`` for each indexed record.

    Only ZIP directories and indexes are read. Supports packages from any writer, including ZIP64,
    ZIP comments, multiple WARC files, and stored, deflated or gzipped indexes. Raises
    :class:`ArchiveError` for a corrupt package, a missing index or a deflated WARC file.
    """
    paths_df = archives_df.select("archive")
    repartitioned_df = paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(_read_indexes, _to_ddl(_INDEX_ENTRY_SCHEMA))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record for each index row, including its ``payload`` (null for revisits).

    The other columns are ``page_id``, ``url``, ``record_type``, ``record_id`` and
    ``refers_to_id``. Records are range-partitioned, so large packages are split across tasks and
    adjacent records are fetched in a single read.
    """
    ranges_df, metrics = materialize_with_metrics(
        index_df.select("archive", "offset", "length"), bytes=F.sum("length")
    )
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max((metrics["bytes"] or 0) // _BYTES_PER_TASK + 1, parallelism)
    repartitioned_df = ranges_df.repartitionByRange(num_partitions, "archive", "offset")
    return repartitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        _read_ranges, _to_ddl(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response and add that page's ID as ``refers_to``.

    The input is materialized first, so prefer columns derived from the payload to the payload
    itself. These values are null for revisits whose response is missing from the input.
    """
    records_df = materialize(records_df)
    (response_col,) = make_temp_column_names(records_df, "_response")
    ref_counts_df = materialize(records_df.groupBy("refers_to_id").count())
    responses_df = records_df.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"),
        F.struct("page_id", *columns).alias(response_col),
    )
    responses_df = responses_df.dropDuplicates(["refers_to_id"]).join(
        ref_counts_df, "refers_to_id", "left_semi"
    )
    joined_df = lookup_join(
        records_df, materialize(responses_df), "refers_to_id", counts=ref_counts_df
    )
    is_revisit = F.col("record_type") == "revisit"
    resolved_cols = {
        name: F.when(is_revisit, F.col(response_col)[name]).otherwise(F.col(name))
        for name in columns
    }
    refers_to = F.when(is_revisit, F.col(response_col)["page_id"])
    return joined_df.withColumns(resolved_cols | {"refers_to": refers_to}).drop(
        response_col
    )


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def _batch(rows: list[dict], column_types: dict[str, str]) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in column_types.items()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(items: Iterable, length: int) -> Iterator[Iterator]:
    """Yield lazy batches of at most ``length`` items. Consume each before requesting the next."""
    for _, batch in groupby(
        enumerate(items), lambda indexed_item: indexed_item[0] // length
    ):
        yield map(itemgetter(1), batch)


def _write_packages(
    folder: str, captured_at: datetime, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_batches(_rows(batches), most):
        name = make_task_file_name(".wacz")
        with create(folder, name) as file, zipfile.ZipFile(file, "w") as package:
            record_count = _write_package(package, pages, captured_at.astimezone(UTC))
        yield pa.RecordBatch.from_pylist([{"name": name, "n_records": record_count}])


def _write_package(
    package: zipfile.ZipFile, pages: Iterator[dict], captured_at: datetime
) -> int:
    index_lines, urls, resources = [], [], []
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    iso_timestamp = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def serialize_and_index_pages() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = write_record(page, captured_at)
            url = target_uri(page["url"])
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": 200,
                "digest": page["digest"],
                "offset": offset,
                "length": len(record),
                "filename": _WARC.removeprefix("archive/"),
            }
            index_lines.append(
                f"{_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n".encode()
            )
            urls.append(url)
            offset += len(record)
            yield record

    def write_member(path: str, chunks: Iterable[bytes]) -> None:
        digest, size = hashlib.sha256(), 0
        with package.open(path, "w", force_zip64=True) as member:
            for chunk in chunks:
                digest.update(chunk)
                size += member.write(chunk)
        resource = {"name": path.rpartition("/")[2], "path": path, "bytes": size}
        resources.append(resource | {"hash": f"sha256:{digest.hexdigest()}"})

    write_member(_WARC, serialize_and_index_pages())
    write_member(_INDEX, sorted(index_lines))
    pages_header = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
    page_entries = chain(
        [pages_header], ({"url": url, "ts": iso_timestamp} for url in urls)
    )
    write_member(_PAGES, (f"{json.dumps(line)}\n".encode() for line in page_entries))
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT key used to sort the index, e.g. ``org,example)/path``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"


def _read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = chain.from_iterable(
        _read_index_entries(row["archive"]) for row in _rows(batches)
    )
    for entry_batch in _iter_batches(entries, _ROWS_PER_BATCH):
        yield _batch(list(entry_batch), _INDEX_ENTRY_SCHEMA)


def _read_index_entries(path: str) -> Iterator[dict]:
    with open_random_access(path) as archive:
        members = list_members(archive)
        warc_ranges = {
            member.name: (content_offset(archive, member), member.size)
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member
            for member in members
            if member.name.startswith("indexes/")
            and member.name.endswith(_INDEX_EXTENSIONS)
        ]
        if not indexes:
            raise ArchiveError(f"{path} has no index")
        for index in indexes:
            chunks = read_member(archive, index)
            for line in _iter_lines(
                _decompress_gzip_stream(chunks)
                if index.name.endswith(".gz")
                else chunks
            ):
                if line.strip() and not line.startswith(b"!"):
                    yield _parse_index_entry(
                        path, json.loads(line.split(b" ", 2)[-1]), warc_ranges
                    )


def _parse_index_entry(
    path: str, fields: dict, warc_ranges: dict[str, tuple[int, int]]
) -> dict:
    warc_offset, warc_size = warc_ranges.get(f"archive/{fields['filename']}", (0, -1))
    offset = int(fields["offset"])
    length = int(fields["length"])
    if not 0 <= offset < offset + length <= warc_size:
        raise ArchiveError(
            f"{path} has no stored {fields['filename']} that holds offset {offset}"
        )
    location = {"archive": path, "offset": warc_offset + offset, "length": length}
    return location | {"url": fields.get("url"), "mime": fields.get("mime")}


def _decompress_gzip_stream(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, entries in groupby(_rows(batches), itemgetter("archive")):
        with open_random_access(path) as archive:
            for ranges in _coalesce_byte_ranges(entries):
                offset = ranges[0][0]
                data = archive.read_at(ranges[-1][1] - offset, offset)
                records = [
                    read_record(data[start - offset : end - offset])
                    for start, end in ranges
                ]
                yield _batch(records, _RECORD_SCHEMA)


def _coalesce_byte_ranges(entries: Iterator[dict]) -> Iterator[list[tuple[int, int]]]:
    """Coalesce sorted byte ranges into contiguous groups of bounded size."""
    ranges = []
    for entry in entries:
        start = entry["offset"]
        if ranges and (
            start != ranges[-1][1] or start - ranges[0][0] > _BYTES_PER_READ
        ):
            yield ranges
            ranges = []
        ranges.append((start, start + entry["length"]))
    yield ranges
