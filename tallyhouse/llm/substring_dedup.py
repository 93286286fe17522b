"""Substring deduplication: remove passages that repeat earlier text, using seed-and-extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in every window of words. The
   choice depends only on the window, so identical windows have the same anchor at the same offset.
2. Each anchor is joined only to its earliest occurrence, forming a seed. A passage shared by a
   million documents therefore produces a million seeds rather than one per pair of documents.
3. The words around the earlier occurrence are fetched, and the seed is extended word by word in
   both directions.
4. A window may match a later occurrence of its anchor but not the earliest. These few unresolved
   windows go through a second join that uses the entire window as the anchor.

This finds every repeat. Overlapping and adjacent matches are merged into maximal matches.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    encode_utf8,
    build_binary_array,
    span_coverage_mask,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    build_struct_array,
)
from tallyhouse.llm.frames import (
    map_text_batches,
    apply_text_udf,
    setting,
    limit_arrow_batch_size,
)
from tallyhouse.llm.words import RollingHashes, Words
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.operators.dedup import find_duplicate_keys
from tallyhouse.operators.joins import lookup_join, salted_lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_result

_EXCERPT_WORDS = 64
_TEXT = ["doc_id", "variant"]
_SOURCE = ["source_id", "source_variant"]
# Lets Spark delete a step's shuffle files as soon as its table is written, not at some later point.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MatchLengths:
    """Minimum repeat length (``window``) and anchor length, both in words.

    The anchor length doesn't affect the result. Longer anchors are selected more densely but
    produce fewer chance matches.
    """

    window: int = 20
    anchor: int = 10

    def __post_init__(self):
        if not 0 < self.anchor <= self.window:
            raise ValueError("an anchor has at least one word, and at most a window's")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past either end of its anchor."""
        return self.window - self.anchor


def find_repeats(docs: DataFrame, lengths: MatchLengths = MatchLengths()) -> DataFrame:
    """Return maximal repeats that together cover exactly the windows with an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by word position. Words are split on ASCII
    whitespace and indexed from 0. In each row, words [``start``, ``end``) of the text identified by
    ``doc_id`` and ``text_hash`` match those of ``source_id`` beginning at ``source_start``. See
    :func:`remove_repeats` for null and duplicate handling.
    """
    spark = docs.sparkSession
    texts = _deduplicate_texts(docs)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, True), limit_arrow_batch_size(spark):
        requests = materialize_result(
            spark, lambda: _build_excerpt_requests(texts, lengths)
        )
        extended = materialize(_extend_seeds(texts, requests, lengths))
        unresolved = extended.filter("anchor IS NOT NULL").drop(
            "source_id", "source_start"
        )
        resolved = _seeds(unresolved, "text_hash").drop("source_variant")
    later_occurrences = resolved.filter("doc_id <> source_id OR start <> source_start")
    return _merge_overlapping_matches(
        extended.filter("anchor IS NULL").unionByName(later_occurrences)
    )


def remove_repeats(
    docs: DataFrame, lengths: MatchLengths = MatchLengths()
) -> DataFrame:
    """Remove every word in ``text`` that is covered by a repeat from :func:`find_repeats`.

    Words are removed with their trailing whitespace; the rest of the text is unchanged. Adds
    ``n_words`` (the input word count), ``n_removed`` and the ``removed`` word spans. Windows are
    matched against the original input, so the first occurrence of a passage is always kept.

    Returns one row per input row. A null text stays null and has zero words. Rows with a null id
    can't be ordered, so they are left intact and never used as a source. Rows sharing an id are
    ordered by word position only, so duplicate rows get identical results; they are distributed
    across tasks however many there are. Other columns pass through, except that columns with the
    same name as an output column are overwritten.
    """
    key_col, repeats_col = make_temp_column_names(docs, "_key", "_repeats")
    repeats = materialize(
        find_repeats(docs, lengths)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("start", "end")).alias(repeats_col))
        .select(F.concat_ws(":", "doc_id", "text_hash").alias(key_col), repeats_col)
    )
    keyed = docs.withColumn(
        key_col, F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64("text"))
    )
    joined = salted_lookup_join(
        keyed, repeats, key_col, counts=find_duplicate_keys(keyed, key_col)
    )
    deduplicated = apply_text_udf(
        _remove_repeated_spans,
        "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>",
        repeats_col,
    )
    output_columns = {
        name: deduplicated[name] for name in ("text", "n_words", "n_removed", "removed")
    }
    return joined.withColumns(output_columns).drop(key_col, repeats_col)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct texts per id, with a ``variant`` column to distinguish them.

    ``variant`` is the text hash for duplicate ids and otherwise 0, which adds almost no shuffle
    overhead.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    duplicate_ids = materialize(find_duplicate_keys(texts, "doc_id"))
    with_counts = lookup_join(
        texts.dropna(), duplicate_ids, "doc_id", counts=duplicate_ids
    )
    unique_id_texts = with_counts.filter("count IS NULL").selectExpr(
        "doc_id", "0L AS variant", "text"
    )
    duplicate_id_texts = with_counts.filter("count > 1").selectExpr(
        "doc_id", "xxhash64(text) AS variant", "text"
    )
    return unique_id_texts.union(materialize(duplicate_id_texts.dropDuplicates(_TEXT)))


def _seeds(anchors: DataFrame, variant_col: str) -> DataFrame:
    """Pair each later occurrence of an anchor with its source, the earliest occurrence.

    ``anchors`` must be materialized. Ties on id and word position are broken by ``variant_col``.
    """
    position = F.struct("doc_id", "start", variant_col)
    earliest = anchors.groupBy("anchor").agg(
        F.min(position).alias("source"), F.count("*")
    )
    repeated_anchors = materialize(
        earliest.toDF("anchor", "source", "count").filter("count > 1")
    )
    joined = salted_lookup_join(
        anchors,
        repeated_anchors.drop("count"),
        "anchor",
        "inner",
        counts=repeated_anchors,
    )
    seeds = joined.filter(position > F.col("source")).select(
        *anchors.columns, "source.*"
    )
    return seeds.toDF(*anchors.columns, "source_id", "source_start", "source_variant")


def _build_excerpt_requests(texts: DataFrame, lengths: MatchLengths) -> DataFrame:
    """Group each document's ``seeds`` by the source ``block`` they refer to."""
    select_anchors = partial(_select_anchors, lengths=lengths)
    anchors = map_text_batches(
        texts, select_anchors, "anchor long, doc_id long, variant long, start int"
    )
    return (
        _seeds(materialize(anchors), "variant")
        .groupBy(
            *_TEXT, *_SOURCE, F.expr(f"source_start DIV {_EXCERPT_WORDS} AS block")
        )
        .agg(F.collect_set(F.struct("start", "source_start")).alias("seeds"))
        .withColumn(
            "salt",
            F.pmod(F.hash(*_TEXT), F.lit(get_shuffle_partitions(texts.sparkSession))),
        )
    )


def _extend_seeds(
    texts: DataFrame, requests: DataFrame, lengths: MatchLengths
) -> DataFrame:
    """Join each document to the source excerpts its seeds refer to, and extend the seeds.

    Only fixed-size excerpts are shuffled to a document, never the full source text. Each excerpt is
    extracted once and replicated per salt, which spreads the documents that request the same
    excerpt across all partitions.
    """
    texts = texts.repartition(*_TEXT)
    requested_blocks = (
        requests.groupBy(_SOURCE).agg(F.collect_set("block")).toDF(*_TEXT, "blocks")
    )
    excerpts = map_text_batches(
        texts.join(requested_blocks, _TEXT),
        partial(_extract_excerpts, lengths=lengths),
        "source_id long, source_variant long, block long, skipped long, excerpt binary",
    )
    salts = requests.select(*_SOURCE, "block", "salt").distinct()
    salted_excerpts = excerpts.join(salts, [*_SOURCE, "block"])
    excerpts_by_doc = (
        requests.join(salted_excerpts, [*_SOURCE, "block", "salt"])
        .groupBy(_TEXT)
        .agg(
            F.collect_list(F.struct("source_id", "skipped", "excerpt", "seeds")).alias(
                "excerpts"
            )
        )
    )
    return map_text_batches(
        texts.join(excerpts_by_doc, _TEXT).withColumn("text_hash", F.xxhash64("text")),
        partial(_match_excerpts, lengths=lengths),
        "doc_id long, text_hash long, start long, end long, "
        "source_id long, source_start long, anchor binary",
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same source and relative offset."""
    diagonal_keys = ["doc_id", "text_hash", "source_id", "shift"]
    window_spec = Window.partitionBy(*diagonal_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("shift", F.col("source_start") - F.col("start"))
        .repartition("doc_id", "text_hash")
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("repeat", F.count_if("after_gap").over(window_spec))
        .groupBy(*diagonal_keys, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("source_start", F.col("start") + F.col("shift"))
        .select("doc_id", "text_hash", "start", "end", "source_id", "source_start")
    )


def _select_anchors(batch: pa.RecordBatch, lengths: MatchLengths) -> pa.RecordBatch:
    """Select the anchor-length phrase with the minimum hash in each window, leftmost on ties."""
    words = Words(batch["text"])
    phrase_starts = np.arange(len(words) - lengths.anchor + 1)
    hashes = RollingHashes(words.hashes()).at(phrase_starts, lengths.anchor)
    n_windows = max(len(words) - lengths.window + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    anchor_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, lengths.reach + 1):
        candidate_hashes = hashes[offset : offset + n_windows]
        anchor_offsets[candidate_hashes < min_hashes] = offset
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    window_starts = np.flatnonzero(words.remaining >= lengths.window)
    anchor_starts = np.flatnonzero(
        np.bincount(window_starts + anchor_offsets[window_starts])
    )
    return pa.record_batch(
        {
            "anchor": hashes[anchor_starts],
            **{name: batch[name].take(words.text[anchor_starts]) for name in _TEXT},
            "start": words.place[anchor_starts].astype(np.int32),
        }
    )


def _extract_excerpts(batch: pa.RecordBatch, lengths: MatchLengths) -> pa.RecordBatch:
    """Extract each requested block, with enough context to cover every window of its anchors."""
    words = Words(batch["text"])
    blocks, doc_idx = flatten_list_array(batch["blocks"])
    block_start = blocks.to_numpy() * _EXCERPT_WORDS
    excerpt_start = np.maximum(block_start - lengths.reach, 0)
    excerpt_end = np.minimum(
        block_start + _EXCERPT_WORDS + lengths.window, words.counts[doc_idx]
    )
    excerpts = words.phrases(
        words.first[doc_idx] + excerpt_start, words.first[doc_idx] + excerpt_end
    )
    return pa.record_batch(
        {
            "source_id": batch["doc_id"].take(doc_idx),
            "source_variant": batch["variant"].take(doc_idx),
            "block": blocks,
            "skipped": excerpt_start,
            "excerpt": pa.array(excerpts, pa.binary()),
        }
    )


def _match_excerpts(batch: pa.RecordBatch, lengths: MatchLengths) -> pa.RecordBatch:
    """Return extended seeds at least one window long, followed by the unresolved windows.

    Each unresolved window has its digest in the ``anchor`` column.
    """
    excerpts, excerpt_doc_idx = flatten_list_array(batch["excerpts"])
    seeds, excerpt_idx = flatten_list_array(excerpts.field("seeds"))
    words = Words(
        pa.concat_arrays(
            [encode_utf8(batch["text"]), encode_utf8(excerpts.field("excerpt"))]
        )
    )
    doc_idx = excerpt_doc_idx[excerpt_idx]
    source_idx = len(batch) + excerpt_idx
    start, source_start = (
        seeds.field(name).to_numpy() for name in ("start", "source_start")
    )
    source_id = excerpts.field("source_id").to_numpy()[excerpt_idx]
    doc_pos = words.first[doc_idx] + start
    source_pos = (
        words.first[source_idx]
        + source_start
        - excerpts.field("skipped").to_numpy()[excerpt_idx]
    )

    word_ids = words.ids()
    max_right = np.minimum(
        words.first[doc_idx + 1] - doc_pos, words.first[source_idx + 1] - source_pos
    )
    max_left = np.minimum(start, source_pos - words.first[source_idx])
    n_right = _count_matching_words(
        word_ids, doc_pos, source_pos, 1, np.minimum(max_right, lengths.window)
    )
    n_left = _count_matching_words(
        word_ids, doc_pos - 1, source_pos - 1, -1, np.minimum(max_left, lengths.reach)
    )
    is_later = (batch["doc_id"].to_numpy()[doc_idx] != source_id) | (
        start != source_start
    )
    is_match = is_later & (n_left + n_right >= lengths.window)
    starts = (doc_pos - n_left)[is_match]
    ends = (doc_pos + n_right)[is_match]

    first_window_start = doc_pos - np.minimum(start, lengths.reach)
    is_candidate = span_coverage_mask(first_window_start, doc_pos + 1, len(words)) & (
        words.remaining >= lengths.window
    )
    unresolved_starts = np.flatnonzero(
        is_candidate
        & ~span_coverage_mask(starts, ends - lengths.window + 1, len(words))
    )
    digests = map(
        xxh3_128_digest,
        words.phrases(unresolved_starts, unresolved_starts + lengths.window),
    )

    def build_batch(
        starts: np.ndarray, ends: np.ndarray, **overrides: pa.Array
    ) -> pa.RecordBatch:
        text_idx = words.text[starts]
        nulls = pa.nulls(len(starts), pa.int64())
        columns = {name: batch[name].take(text_idx) for name in ("doc_id", "text_hash")}
        columns |= {
            "start": starts - words.first[text_idx],
            "end": ends - words.first[text_idx],
        }
        columns |= {"source_id": nulls, "source_start": nulls}
        return pa.record_batch(
            columns | {"anchor": pa.nulls(len(starts), pa.binary())} | overrides
        )

    source_columns = {
        "source_id": source_id[is_match],
        "source_start": (source_start - n_left)[is_match],
    }
    matched = build_batch(starts, ends, **source_columns)
    unresolved = build_batch(
        unresolved_starts,
        unresolved_starts + lengths.window,
        anchor=pa.array(digests, pa.binary()),
    )
    return pa.concat_batches([matched, unresolved])


def _count_matching_words(
    word_ids: np.ndarray,
    doc_pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, up to ``limits``."""
    counts = np.zeros(len(doc_pos), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        offsets = direction * counts[active]
        active = active[
            word_ids[doc_pos[active] + offsets]
            == word_ids[source_pos[active] + offsets]
        ]
        counts[active] += 1
        active = active[counts[active] < limits[active]]
    return counts


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    words = Words(texts)
    repeats, doc_idx = flatten_list_array(repeats)
    starts, ends = (
        words.first[doc_idx] + repeats.field(name).to_numpy()
        for name in ("start", "end")
    )
    is_removed = span_coverage_mask(starts, ends, len(words))
    first_word = np.flatnonzero(
        is_removed & (~np.roll(is_removed, 1) | (words.place == 0))
    )
    last_word = np.flatnonzero(
        is_removed & (~np.roll(is_removed, -1) | (words.remaining == 1))
    )

    doc_idx = words.text[first_word]
    word_offsets = np.append(words.starts, len(words.data))
    text_end = words.text_offsets[doc_idx + 1]
    byte_ranges = np.column_stack(
        [words.starts[first_word], np.minimum(word_offsets[last_word + 1], text_end)]
    )
    offset_shifts = lengths_to_offsets(byte_ranges[:, 1] - byte_ranges[:, 0])[
        np.searchsorted(byte_ranges[:, 0], words.text_offsets)
    ]
    retained_bytes = np.concatenate(np.split(words.data, byte_ranges.ravel())[::2])
    deduplicated = build_binary_array(
        retained_bytes, words.text_offsets - offset_shifts
    ).cast(pa.string(), safe=False)
    spans = build_struct_array(
        start=words.place[first_word], end=words.place[last_word] + 1
    )
    return build_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated, None),
        n_words=words.counts,
        n_removed=words.sum_by_text(is_removed),
        removed=build_list_array(spans, doc_idx, len(texts)),
    )
