"""Prefilter with a Bloom filter on a small set of join keys, so most texts skip the shuffle join.

Each key sets three bits in one 64-bit word, so the filter is a table of words and a membership
test is one broadcast join. See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.sources.scratch import materialize

# The false positive rate is about 1% with 10 million keys and 13% with 30 million.
_BLOOM_FILTER_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys``, and possible matches.

    ``keys`` must have one column of the same type as ``key``; null is treated as a regular value.
    At most ``num_words`` rows are broadcast regardless of the number of keys. More keys raise the
    false positive rate but never cause false negatives. Each returned DataFrame scans ``df``
    without a shuffle and has only the input columns.
    """
    hash_col, index_col, bits_col = make_temp_column_names(
        df, "_hash", "_place", "_bits"
    )
    word_index = F.pmod(F.shiftrightunsigned(hash_col, 18), F.lit(num_words))
    mask = F.expr(
        " | ".join(f"(1L << int(({hash_col} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    hashes = keys.select(F.xxhash64(*keys.columns).alias(hash_col))
    bloom_filter = materialize(
        hashes.groupBy(word_index.alias(index_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    probe_df = df.withColumn(hash_col, F.xxhash64(key))
    probe_df = probe_df.join(
        F.broadcast(bloom_filter), word_index == F.col(index_col), "left"
    )
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    unmatched, candidates = (
        probe_df.filter(condition).drop(hash_col, index_col, bits_col)
        for condition in (~might_match, might_match)
    )
    return unmatched, candidates
