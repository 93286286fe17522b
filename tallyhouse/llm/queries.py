"""Jobs that run each corpus operator with default settings on a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels``. Each job returns
per-row results, with digests in place of long texts. Files are written to the shared scratch
directory.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import web_archives
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import limit_arrow_batch_size
from tallyhouse.llm.identifiers import PII_TYPES
from tallyhouse.llm.mixing import (
    OTHER,
    DomainWeights,
    Recipe,
    mix_sources,
    estimate_token_count,
)
from tallyhouse.llm.personal_data import DISCOVERED_PII_TYPE, find_personal_data
from tallyhouse.llm.quality import COUNT_COLUMNS, RepetitionLimits, evaluate_repetition
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.url_filter import evaluate_urls, url_path
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, new_folder
from tallyhouse.sources.tables import read_table

NUM_SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_LANGUAGES = {"en": 45, "de": 17, "fr": 17, "es": 16, OTHER: 5}
RECIPE = Recipe(
    {
        "web": DomainWeights(
            40, _LANGUAGES, {f"src{i}": 1 for i in range(10)} | {OTHER: 1}
        ),
        "articles": DomainWeights(
            35, _LANGUAGES, {f"src{i}": 1 for i in range(10, 15)}
        ),
        "books": DomainWeights(25, _LANGUAGES, {f"src{i}": 1 for i in range(15, 20)}),
    }
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to host reputation.

    The trailing number in a page's URL path is its ``doc_id``. A page counts as a bad outcome if
    that document is labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = materialize(labels.agg(F.max(is_bad).alias("bad")))
    doc_id = F.regexp_extract(url_path(), r"/([0-9]+)(/|\.\w+)?\z", 1).try_cast("long")
    outcomes = lookup_join(
        pages.withColumn("doc_id", doc_id), labels, "doc_id", "inner"
    )
    return evaluate_urls(pages, outcomes, URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words across documents, keeping the first occurrence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digests = remove_repeats(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )
    with limit_arrow_batch_size(spark):
        return materialize(digests)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents, ordered by id, to 16 shards of roughly equal byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return one row per document.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report which item."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        "coverage",
        F.array_size("tiles").alias("n_tiles"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample by ``RECIPE`` with the corpus token count as budget, returning one row per sample."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_tokens", estimate_token_count()
    )
    sampled = mix_sources(docs, RECIPE, F.col("n_tokens"))
    return sampled.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans, both fixed-format and discovered from context."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_TYPES
        ],
        F.sha2(format_spans(filter_spans(*PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(DISCOVERED_PII_TYPE)).cast("long").alias("n_discovered"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filters."""
    limits = RepetitionLimits()
    evaluated = evaluate_repetition(read_table(spark, data_dir, "documents"), limits)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rule", *limits.shares()
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to packaged web archives, read them back, and return one row per record."""
    output_dir = new_folder(spark, "archives")
    web_archives.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    index = web_archives.read_index(web_archives.list_archives(spark, output_dir))
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = (
        web_archives.read_records(index)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    resolved = web_archives.resolve_revisits(records, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")
