"""Read and write a corpus as flat files of token ids that a training job can memory-map.

The corpus is range-partitioned by ``doc_id`` into parts of three files each:

``<name>.bin``  concatenated token ids, little-endian and unsigned: 16 bits if all fit, else 32
``<name>.idx``  64-bit offsets into the token ids: each document's start, plus the end of the last
``<name>.doc``  each document's ``doc_id``, as an Arrow file

The manifest lists each part's ``name``, ``dtype``, ``n_docs``, ``n_tokens`` and ``base``, the total
token count of all earlier parts. This lets the parts form one sequence without being concatenated.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import build_binary_array, chunk_by_size, chunk_texts
from tallyhouse.llm.encoding import Encoder
from tallyhouse.llm.frames import limit_arrow_batch_size
from tallyhouse.llm.prefix_sums import (
    range_partition_id,
    exclusive_prefix_sum,
    text_size,
)
from tallyhouse.llm.task_files import (
    create,
    make_task_file_name,
    open_random_access,
    read_manifest,
    write_manifest,
)
from tallyhouse.sources.scratch import materialize_with_metrics

_PART_BYTES = 2**27
_IDS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    part_bytes: int = _PART_BYTES,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    Each part holds about ``part_bytes`` of text. The tokenizer file only needs to be readable on
    the driver. Special tokens that appear in a text are encoded as their special ids (the
    tokenizer's default) unless ``specials_as_text`` is set.

    A null or empty text produces only ``end_id``. Null ids sort first, rows sharing an id are
    ordered by text hash, and duplicate rows are preserved. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    # The input partition id spreads duplicate rows across parts. They are interchangeable, so the
    # token sequence is unaffected.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    sort_keys = ["doc_id", *tiebreakers]
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumns(tiebreakers)
    sizes, metrics = materialize_with_metrics(
        texts.select(*sort_keys, text_size().alias("size")),
        total=F.zeroifnull(F.sum("size")),
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_parts = max(metrics["total"] // part_bytes + 1, parallelism)
    partitioned = texts.repartitionById(
        n_parts, range_partition_id(sizes, sort_keys, n_parts)
    )
    new_encoder = partial(Encoder, tokenizer_json, dtype, specials_as_text)
    manifest = partitioned.sortWithinPartitions(sort_keys).mapInArrow(
        partial(
            _write_part,
            folder=folder,
            new_encoder=new_encoder,
            dtype=dtype,
            end_id=end_id,
        ),
        "name string, dtype string, n_docs long, n_tokens long",
    )
    with limit_arrow_batch_size(docs.sparkSession):
        write_manifest(
            manifest.withColumn("base", exclusive_prefix_sum("n_tokens", ["name"])),
            folder,
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an integer array or, if ``packed`` is set, binary little-endian 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    ids_type = "binary" if packed else "array<long>"
    return manifest.repartitionByRange(max(manifest.count(), 1), "name").mapInArrow(
        partial(_read_parts, folder=folder, packed=packed),
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def load_part(
    folder: str, name: str, dtype: str
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Load a part's token ids, offsets and document ids without Spark.

    Files on a mounted file system are memory-mapped; files in an object store are downloaded.
    """

    def read_buffer(extension: str) -> pa.Buffer:
        with open_random_access(f"{folder}/{name}.{extension}", mapped=True) as file:
            return file.read_buffer()

    doc_ids = pa.ipc.open_file(read_buffer("doc")).read_all()["doc_id"].combine_chunks()
    return (
        np.frombuffer(read_buffer("bin"), dtype),
        np.frombuffer(read_buffer("idx"), "<u8"),
        doc_ids,
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    new_encoder: Callable[[], Encoder],
    dtype: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = new_encoder()
    name = make_task_file_name()
    n_docs = n_tokens = 0
    with (
        create(folder, f"{name}.bin") as ids_file,
        create(folder, f"{name}.idx") as offsets_file,
        create(folder, f"{name}.doc") as docs_file,
        pa.ipc.new_file(
            docs_file, first_batch.select(["doc_id"]).schema
        ) as doc_id_writer,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_id_writer.write(batch.select(["doc_id"]))
            n_docs += len(batch)
            for chunk in chunk_texts(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids_file.write(np.insert(ids, offsets[1:], end_id))
                end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                offsets_file.write(end_offsets.astype("<u8"))
                n_tokens = int(end_offsets[-1])
    part = {"name": name, "dtype": dtype, "n_docs": n_docs, "n_tokens": n_tokens}
    yield pa.RecordBatch.from_pylist([part])


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        all_ids, offsets, doc_ids = load_part(folder, part["name"], part["dtype"])
        expected_lengths = (part["n_tokens"], part["n_docs"] + 1, part["n_docs"])
        if (len(all_ids), len(offsets), len(doc_ids)) != expected_lengths:
            raise OSError(f"the files of {part['name']} don't agree with the manifest")
        offsets = offsets.astype(np.int64)
        for chunk in chunk_by_size(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            ids = all_ids[bounds[0] : bounds[-1]]
            relative_offsets = bounds - bounds[0]
            if packed:
                ids = build_binary_array(ids.astype("<u4"), 4 * relative_offsets).cast(
                    pa.binary()
                )
            else:
                ids = pa.ListArray.from_arrays(
                    relative_offsets.astype(np.int32), ids.astype(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk],
                    "start": part["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids,
                }
            )
