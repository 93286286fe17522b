"""Ragged data inside a task: flat NumPy arrays with offsets, to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several pieces starts if they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces that are laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of several spans, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans. Ends are exclusive."""
    opened = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(opened[:size]) > 0


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to at most ``limit`` plus one row's size."""
    run = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def chunk_texts(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of a few megabytes, which bounds the memory of array operations."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def encode_utf8(texts: pa.Array) -> pa.Array:
    """The texts in UTF-8, with an empty one for null."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts end to end, and their offsets in it."""
    filled = encode_utf8(texts)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between the offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.Array:
    """``count`` lists, each with the values that it owns. Owners must ascend."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(nested: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and the list that owns each. A null list has none."""
    return nested.flatten(), lengths_to_parent_indices(
        nested.value_lengths().fill_null(0).to_numpy()
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long columns as one column of structs."""
    return pa.record_batch(fields).to_struct_array()
