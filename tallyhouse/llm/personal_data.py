"""Detect PII using fixed formats and context patterns bootstrapped from the corpus.

Emails, IP addresses, card numbers and phone numbers are the seeds. Context patterns are the words
around a seed or any other identifier-like string. Patterns and the distinct strings they match
(instances) form a bipartite graph that is scored iteratively: a pattern is trusted if most of its
instances are PII, and the instances of a trusted pattern become evidence for other patterns.
See Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections"
(2000).
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyhouse.llm.bounds import lower_bound
from tallyhouse.llm.frames import (
    map_text_batches,
    apply_text_udf,
    text_key,
    with_findings,
)
from tallyhouse.llm.identifiers import (
    PII_TYPES,
    find_candidate_spans,
    extract_context_patterns,
    find_fixed_format_spans,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

DISCOVERED_PII_TYPE = "identifier"

_CONVERGENCE_TOLERANCE = 0.001
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping context patterns.

    A pattern is trusted if the Wilson lower bound of its precision at ``confidence`` reaches
    ``min_precision``. Seeds score 1. A discovered instance scores its best pattern's bound times
    ``decay``, so evidence weakens with distance from the seeds. Scoring stops after
    ``iterations`` rounds, or earlier on convergence.
    """

    min_precision: float = 0.6
    confidence: float = 0.95
    decay: float = 0.95
    iterations: int = 3

    def __post_init__(self):
        if self.iterations < 1:
            raise ValueError("the patterns must be scored at least once")


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add PII ``spans``, each with a ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, with ties in ``PII_TYPES`` order. Fixed-format spans of different
    kinds may overlap. A candidate matched by a trusted pattern has the kind ``identifier`` and
    never overlaps another span.

    Patterns are scored on distinct instances, so duplicate texts and rows add no weight and get
    identical results. Ids are ignored. Null or empty text gets an empty array, and empty input
    gives empty output. An existing ``spans`` column is overwritten; all other columns pass through.
    """
    joined, spans_col = with_findings(docs, _find_spans_by_text(docs, config))
    return joined.withColumn(
        "spans", F.coalesce(spans_col, F.array().cast(_SPANS_TYPE))
    ).drop(spans_col)


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace :func:`find_personal_data` spans in ``text`` with placeholders such as ``[email]``.

    Overlapping spans are merged and use the first span's placeholder. Everything else, including
    null text, is unchanged.
    """
    joined, spans_col = with_findings(docs, _find_spans_by_text(docs, config))
    return joined.withColumn(
        "text", apply_text_udf(_redact_texts, "string", spans_col)
    ).drop(spans_col)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Materialize every seed and candidate mention with its ``patterns`` and instance hash."""
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select(text_key(), "text")
    columns = (
        "start long, end long, kind string, instance binary, patterns array<string>"
    )
    return materialize(
        map_text_batches(texts, _extract_mentions, f"text_key binary, {columns}")
    )


def learn_trusted_patterns(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Materialize each trusted ``pattern`` with its distinct instance ``count`` and ``score``."""
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.filter("kind IS NOT NULL").select(
        "instance", F.lit(1.0).alias("belief")
    )
    score = lower_bound(F.zeroifnull(F.sum("belief")), F.count("*"), config.confidence)
    beliefs, previous_total = seeds, 0.0
    for _ in range(config.iterations):
        instances = materialize(
            beliefs.groupBy("instance").agg(F.max("belief").alias("belief"))
        )
        trusted_patterns, metrics = materialize_with_metrics(
            lookup_join(edges, instances, "instance")
            .groupBy("pattern")
            .agg(F.count("*").alias("count"), F.round(score, 9).alias("score"))
            .filter(F.col("score") >= config.min_precision),
            total=F.zeroifnull(F.sum("score")),
        )
        if metrics["total"] - previous_total < _CONVERGENCE_TOLERANCE:
            break
        previous_total = metrics["total"]
        trusted_edges = lookup_join(edges, trusted_patterns, "pattern", "inner")
        beliefs = seeds.union(
            trusted_edges.select("instance", config.decay * F.col("score"))
        )
    return trusted_patterns


def _find_spans_by_text(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = find_mentions(docs)
    trusted_patterns = learn_trusted_patterns(mentions, config)
    candidates = mentions.filter("kind IS NULL").withColumn(
        "pattern", F.explode("patterns")
    )
    discovered = lookup_join(candidates, trusted_patterns, "pattern", "inner").select(
        mentions.columns
    )
    pii_mentions = mentions.filter("kind IS NOT NULL").union(
        discovered.fillna(DISCOVERED_PII_TYPE, "kind")
    )
    kind_rank = F.array_position(
        F.lit([*PII_TYPES, DISCOVERED_PII_TYPE]), F.col("kind")
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_rank, "kind", "end"))
    )
    spans = F.transform(
        sorted_spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    return materialize(
        pii_mentions.groupBy("text_key").agg(spans.cast(_SPANS_TYPE).alias("finding"))
    )


def _extract_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist()):
        seeds = list(find_fixed_format_spans(text))
        for span in (*seeds, *find_candidate_spans(text, seeds)):
            instance_hash = xxh3_128_digest(
                text[span.start : span.end].lower().encode()
            )
            rows.append(
                (key, *span, instance_hash, extract_context_patterns(text, span))
            )
    columns = {
        "text_key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(columns)))


def _redact_texts(texts: pa.Array, spans_per_text: pa.Array) -> pa.Array:
    def redact(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return "".join([*segments, text[cursor:]])

    pairs = zip(texts.to_pylist(), spans_per_text.to_pylist())
    return pa.array(
        [redact(text, spans) if spans else text for text, spans in pairs], pa.string()
    )
