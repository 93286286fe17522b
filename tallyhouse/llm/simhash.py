"""Near-duplicate detection using SimHash fingerprints and exact search by multi-index hashing.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    chunk_by_size,
    flatten_list_array,
    lengths_to_offsets,
    expand_spans,
)
from tallyhouse.llm.frames import apply_text_udf
from tallyhouse.llm.words import Words
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_BLOCK = 512
_COMPARISONS_PER_CHUNK = 500_000
_EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node long, neighbour long"


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance for a match, and number of index segments.

    The segment count doesn't affect the result. Fewer segments mean more probes but smaller
    buckets; two segments suit billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2

    def __post_init__(self):
        if self.segments not in (2, 4, 8):
            raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text``, the strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    is treated as a single shingle. Null and empty texts have fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component. Each distinct
    fingerprint is searched only once, regardless of how many documents share it.

    Null and empty texts share fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are matched too, and ``component_id`` is null only if every id in
    the component is null. Empty input produces empty output, and other columns are ignored.
    """
    clustered = materialize(_cluster_by_fingerprint(docs, config).drop("text_hash"))
    groups = clustered.groupBy("root").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("count")
    )
    groups = materialize(groups.filter("count > 1"))
    return lookup_join(clustered, groups.drop("count"), "root", counts=groups).select(
        "doc_id", "fingerprint", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, with columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    first_per_group = (
        _cluster_by_fingerprint(docs, config)
        .groupBy("root")
        .agg(F.min(sort_key).alias("first"))
    )
    key_col, row_number_col = make_temp_column_names(docs, "_identity", "_copy")
    keys_to_keep = first_per_group.select(
        F.struct("first.doc_id", "first.text_hash").alias(key_col)
    )
    # Match nullability up front, or the join would cast the key and shuffle the texts again.
    join_key = F.struct("doc_id", F.xxhash64("text")).cast(
        keys_to_keep.schema[key_col].dataType
    )
    return (
        docs.withColumn(key_col, join_key)
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _cluster_by_fingerprint(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's id, text hash, fingerprint and ``root`` (its group's min fingerprint)."""
    fingerprints = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint(config.shingle_words).alias("fingerprint"),
        )
    )
    fingerprint_counts = materialize(fingerprints.groupBy("fingerprint").count())
    roots = connected_components(
        find_near_duplicate_edges(fingerprint_counts, config)
    ).toDF("fingerprint", "root")
    joined = lookup_join(fingerprints, roots, "fingerprint", counts=fingerprint_counts)
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges with the same connected components as the full set of near-duplicate pairs.

    ``fingerprints`` must be distinct and materialized.

    Two fingerprints within Hamming distance *d* differ by at most *d* // *segments* bits in some
    segment. Each bucket in a segment's table therefore probes the buckets within that radius, and
    candidates are verified against the full distance. Tasks emit only a spanning forest of the
    verified pairs. Skewed buckets are split into blocks that are distributed across tasks.
    """
    width = 64 // config.segments
    buckets = [
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(2**width - 1)
        + (shift << width)
        for shift in range(0, 64, width)
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(buckets)).alias("bucket")
    )
    skewed_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > _BLOCK)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / _BLOCK), F.lit(1))
    table = materialize(
        lookup_join(entries, skewed_buckets, "bucket", counts=skewed_buckets)
        .groupBy("bucket", F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probes = _generate_probes(table, width, config.max_distance // config.segments)
    # Within its own bucket, a block probes later blocks, plus itself if it has multiple members.
    first_block = F.expr("if(flips > 0, 0, own_block + if(size(probing) > 1, 0, 1))")
    target_blocks = F.explode(
        F.when(first_block < n_blocks, F.sequence(first_block, n_blocks - 1))
    )
    block_probes = lookup_join(
        probes, skewed_buckets, "bucket", counts=skewed_buckets
    ).withColumn("block", target_blocks)
    candidates = block_probes.join(table, ["bucket", "block"]).select(
        "probing", "members"
    )
    verify = partial(_verify_candidate_pairs, max_distance=config.max_distance)
    edges, metrics = materialize_with_metrics(
        candidates.mapInArrow(verify, _EDGE_SCHEMA), links=F.count("*")
    )
    # Merging neighbouring forests within each task saves most connected-components iterations.
    n_partitions = metrics["links"] // _EDGES_PER_TASK + 1
    return edges.repartitionByRange(n_partitions, "neighbour", "node").mapInArrow(
        _merge_spanning_forests, _EDGE_SCHEMA
    )


def _generate_probes(table: DataFrame, width: int, radius: int) -> DataFrame:
    """Emit one probe per block and ``bucket`` within its Hamming radius.

    For each pair of buckets, only the higher one probes the other.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius + 1)
        for bits in combinations(range(width), distance)
    ]
    return (
        table.withColumn("flips", F.explode(F.lit(flip_masks)))
        .filter("bucket ^ flips <= bucket")
        .selectExpr(
            "bucket ^ flips AS bucket",
            "flips",
            "block AS own_block",
            "members AS probing",
        )
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    starts = np.flatnonzero((words.remaining >= shingle_words) | (words.place == 0))
    shingles = words.phrases(
        starts, starts + np.minimum(words.remaining[starts], shingle_words)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    text_idx = words.text[starts]
    threshold = np.bincount(text_idx, minlength=len(texts))[:, None] / 2
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    fingerprint_bytes = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(
            text_idx * 256 + byte, minlength=256 * len(texts)
        ).reshape(-1, 256)
        fingerprint_bytes.append(
            np.packbits(
                np.einsum("tv,vb->tb", byte_counts, byte_to_bits) > threshold, axis=1
            )
        )
    return pa.array(np.hstack(fingerprint_bytes).view("<i8").ravel())


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_counts, member_counts = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        for chunk in chunk_by_size(
            probe_counts * member_counts, _COMPARISONS_PER_CHUNK
        ):
            probes, row_idx = flatten_list_array(batch["probing"][chunk])
            starts = lengths_to_offsets(member_counts[chunk])[row_idx]
            sizes = member_counts[chunk][row_idx]
            left = np.repeat(probes.to_numpy(), sizes)
            right = (
                batch["members"][chunk]
                .flatten()
                .to_numpy()[expand_spans(starts, sizes)]
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _build_spanning_forest(left[is_match], right[is_match])


def _merge_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield _build_spanning_forest(
            *(column.to_numpy() for column in pa.Table.from_batches(batches))
        )


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_idx, 2)
    root = np.arange(len(nodes))
    while (needs_merge := root[left] != root[right]).any():
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_child], "neighbour": nodes[root][is_child]}
    )
