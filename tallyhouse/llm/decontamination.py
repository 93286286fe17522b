"""Detect documents that contain a benchmark item, even if its passages are reordered or scattered.

A seed is an n-gram of ``min_match`` tokens. Every tile consists of seeds shared by the document
and the item, so detection takes three steps:

1. A single scan reduces each document to the segments whose seeds pass a Bloom filter of the
   benchmark. The filter has a fixed size; a very large benchmark raises its false positive rate
   but does not affect correctness.
2. Those seeds are joined with the item seeds to find candidate pairs that could reach the
   threshold.
3. Greedy string tiling computes how much of the item each candidate document actually covers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import (
    span_coverage_mask,
    build_list_array,
    build_struct_array,
)
from tallyhouse.llm.frames import (
    map_text_batches,
    apply_text_udf,
    text_key,
    with_findings,
)
from tallyhouse.llm.sieve import split_by_bloom_filter
from tallyhouse.llm.tiling import GAP_TOKEN, IndexedText, Tile
from tallyhouse.llm.words import RollingHashes, Words
from tallyhouse.operators.joins import is_small, lookup_join
from tallyhouse.sources.scratch import materialize

_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_FILTER_BITS = 2**27
_BLOOM_HASH_SHIFTS = (10, 37)
_ITEMS_PER_BATCH = 1000
_ITEM_MATCH_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "item": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for matching a document to a benchmark item.

    Tiles of at least ``min_match`` tokens must cover the fraction ``coverage`` of the item, and
    at least ``min_tokens`` tokens (or the entire item, if it is shorter).
    """

    min_match: int = 4
    coverage: float = 0.5
    min_tokens: int = 8

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "a tile needs a token, and the coverage must be above 0 and up to 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Add a ``contaminated`` flag and the count of distinct matching items (``n_items``).

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id; they are null for clean documents. Tokens are lowercased alphanumeric
    sequences, so differences in whitespace and punctuation do not prevent a match.

    The result depends only on a row's text, so duplicate texts and rows get identical results and
    ids may be null. Null or empty text is clean. Items are deduplicated by their tokens, and items
    shorter than ``min_match`` are ignored. Either table may be empty. Input columns pass through
    unless they share a name with an added column, in which case they are replaced.
    """
    annotated, finding_col = with_findings(
        docs, _find_contaminated_texts(docs, benchmark, thresholds)
    )
    finding = F.col(finding_col)
    summary_cols = {
        "contaminated": finding.isNotNull(),
        "n_items": F.zeroifnull(finding["n_items"]),
    }
    best_match_cols = {
        field: finding["best"][field] for field in ("item_id", "coverage", "tiles")
    }
    return annotated.withColumns(summary_cols | best_match_cols).drop(finding_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the columns unchanged.

    If there are too many contaminated texts to broadcast, only the rows that a fixed-size Bloom
    filter reports as possible matches are shuffled.
    """
    findings = _find_contaminated_texts(docs, benchmark, thresholds)

    def drop_matches(df: DataFrame) -> DataFrame:
        annotated, finding_col = with_findings(df, findings)
        return annotated.where(F.isnull(finding_col)).drop(finding_col)

    if is_small(findings):
        return drop_matches(docs)
    clean_docs, candidates = split_by_bloom_filter(
        docs, text_key(), findings.select("text_key")
    )
    return clean_docs.union(drop_matches(materialize(candidates)))


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    items = _items(benchmark, thresholds)
    seeds = materialize(
        items.select(F.explode(F.array_distinct("seeds")).alias("seed"))
        .groupBy("seed")
        .count()
    )
    extract_segments = partial(
        _extract_candidate_segments,
        known=_build_bloom_filter(seeds),
        min_match=thresholds.min_match,
    )
    segments = map_text_batches(
        docs.select(text_key(), "text"),
        extract_segments,
        "text_key binary, seeds array<long>, stretches array<long>, places array<long>",
    )
    segments = materialize(segments.dropDuplicates(["text_key"]))

    doc_seeds = segments.select(
        "text_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    candidate_pairs = materialize(
        lookup_join(
            doc_seeds,
            _build_seed_index(items, seeds, thresholds.min_match),
            "seed",
            "inner",
        )
        .select("text_key", F.inline("holders"))
        .groupBy("text_key", "item", "missing")
        .count()
        .where(F.col("count") * thresholds.min_match >= F.col("missing"))
        .select("text_key", "item")
    )
    # A dump of the whole benchmark pairs with every item, so send its segments only once per batch.
    row_number = F.row_number().over(Window.partitionBy("text_key").orderBy("item"))
    matches = (
        lookup_join(candidate_pairs, items.drop("seeds"), "item")
        .withColumn("batch", F.floor(row_number / _ITEMS_PER_BATCH))
        .groupBy("text_key", "batch")
        .agg(
            F.collect_list(F.struct("item", "item_id", "needed", "tokens")).alias(
                "items"
            )
        )
        .join(segments.drop("seeds").hint("merge"), "text_key")
        .mapInArrow(
            partial(_match_benchmark_items, min_match=thresholds.min_match),
            from_arrow_schema(_ITEM_MATCH_SCHEMA),
        )
    )
    sort_key = F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id", "item")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key)
    finding = F.struct(F.count("*").alias("n_items"), best_match.alias("best"))
    return materialize(matches.groupBy("text_key").agg(finding.alias("finding")))


def _items(benchmark: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Return each distinct ``item`` with its tokens, seeds and required overlap (``needed``)."""
    hashed = apply_text_udf(
        partial(_hash_benchmark_items, min_match=thresholds.min_match),
        "tokens array<long>, seeds array<long>",
    )
    num_tokens = F.size("tokens")
    coverage_tokens = F.ceil(
        num_tokens * F.lit(thresholds.coverage).cast("decimal(10, 9)")
    )
    required_tokens = F.greatest(
        coverage_tokens, F.least(num_tokens, F.lit(thresholds.min_tokens))
    ).cast("int")
    distinct_items = (
        benchmark.select(F.col("item_id").cast("long"), hashed.alias("hashed"))
        .groupBy("hashed.tokens", "hashed.seeds")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": F.xxhash64("tokens"), "needed": required_tokens})
    )
    return materialize(distinct_items).where(F.size("seeds") > 0)


def _build_seed_index(items: DataFrame, seeds: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index from each seed to the items that contain it (``holders``).

    Each entry includes the number of tokens the item's indexed seeds must cover (``missing``).

    A phrase shared by thousands of items would pair them all with every document containing it.
    To avoid this join explosion, each item omits its most frequent seeds, provided that those
    seeds alone cannot reach the match threshold.
    """
    item_seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("place", "seed")
    )
    grouped = lookup_join(item_seeds, seeds, "seed", counts=seeds).groupBy(
        "item", "needed"
    )
    ordered = grouped.agg(
        F.expr("sort_array(collect_list(struct(place, seed, count))) AS seeds")
    )
    covering_counts_sql = f"slice(counts, greatest(token - {min_match} + 1, 1), least(token, {min_match}))"
    positions_sql = f"sequence(1, size(seeds) + {min_match} - 1)"
    max_counts_sql = (
        f"transform({positions_sql}, token -> array_max({covering_counts_sql}))"
    )
    return materialize(
        ordered.withColumn("counts", F.col("seeds.count"))
        .withColumn("commonest", F.expr(max_counts_sql))
        .withColumn("limit", F.expr("element_at(sort_array(commonest, false), needed)"))
        .withColumn(
            "missing", F.expr("needed - size(filter(commonest, each -> each > limit))")
        )
        .select(
            "item",
            "missing",
            F.inline(F.expr("filter(seeds, each -> each.count <= limit)")),
        )
        .groupBy("seed")
        .agg(F.collect_list(F.struct("item", "missing")).alias("holders"))
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build a Bloom filter of all seeds and broadcast it as bytes.

    The bits are aggregated in Spark, so only the bitmap is collected to the driver.
    """
    bits = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(_FILTER_BITS - 1).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    ]
    nonzero_words = (
        seeds.select(F.explode(F.array(bits)).alias("bit"))
        .groupBy(F.expr("bit >> 6 AS place"))
        .agg(F.expr("bit_or(1L << (bit & 63)) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_tokens_and_seeds(
    texts: pa.Array, min_match: int
) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the tokens, token hashes, seed start positions and seed hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    tokens = Words(normalized, _NOT_ALPHANUMERIC)
    hashes = tokens.hashes().view(np.int64)
    starts = np.flatnonzero(tokens.remaining >= min_match)
    return tokens, hashes, starts, RollingHashes(hashes).at(starts, min_match)


def _hash_benchmark_items(texts: pa.Array, min_match: int) -> pa.Array:
    tokens, hashes, starts, seeds = _extract_tokens_and_seeds(texts, min_match)
    return build_struct_array(
        tokens=build_list_array(hashes, tokens.text, len(texts)),
        seeds=build_list_array(seeds, tokens.text[starts], len(texts)),
    )


def _extract_candidate_segments(
    batch: pa.RecordBatch, known: Broadcast, min_match: int
) -> pa.RecordBatch:
    """Extract each text's seeds that pass the Bloom filter ``known``, and the tokens they cover.

    Segments are separated by ``GAP_TOKEN``. Texts with no passing seeds are dropped.
    """
    tokens, hashes, starts, seeds = _extract_tokens_and_seeds(batch["text"], min_match)
    for shift in _BLOOM_HASH_SHIFTS:
        bit = (seeds >> shift) & (_FILTER_BITS - 1)
        is_set = (known.value[bit >> 3] >> (bit & 7)) & 1 == 1
        starts, seeds = starts[is_set], seeds[is_set]
    is_covered = span_coverage_mask(starts, starts + min_match, len(tokens))
    indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    columns = {
        "text_key": batch["text_key"],
        "seeds": build_list_array(seeds, tokens.text[starts], len(batch)),
        "stretches": build_list_array(
            np.where(is_covered, hashes, GAP_TOKEN)[indices],
            tokens.text[indices],
            len(batch),
        ),
        "places": build_list_array(
            tokens.place[indices], tokens.text[indices], len(batch)
        ),
    }
    return pa.record_batch(columns).take(np.unique(tokens.text[starts]))


def _match_benchmark_items(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        columns = batch.select(["text_key", "items", "stretches", "places"]).columns
        for key, items, *segment_fields in zip(*columns):
            segments, positions = (field.values.to_numpy() for field in segment_fields)
            text = IndexedText(segments, min_match)
            for item in items.as_py():
                tiles = text.tiles_of(np.array(item["tokens"], np.int64))
                if (num_covered := sum(tile.length for tile in tiles)) >= item[
                    "needed"
                ]:
                    match = {
                        "text_key": key.as_py(),
                        "coverage": num_covered / len(item["tokens"]),
                    }
                    match["tiles"] = [
                        (item_start, positions[start], length)
                        for item_start, start, length in tiles
                    ]
                    matches.append(item | match)
        yield pa.RecordBatch.from_pylist(matches, _ITEM_MATCH_SCHEMA)
