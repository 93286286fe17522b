"""Exact similarity search for strings within edit distance 2, without pairwise comparison.

Two strings are at most *k* edits apart if and only if both match a template with *k* wildcards,
each matching zero or one character: ``te?r?n`` matches ``tehran`` and ``tern``. Each string is
expanded into its templates, and an aggregation finds the minimum node per template. The cost
scales with the number of strings, regardless of how many are similar.

A string of length *n* matches about ``2 * n * n`` templates, too many for long strings. Wildcards
therefore start as blocks that each mask a sixteenth of the template. Blocks are split further,
down to single characters, only if another string matches on all unmasked characters. Strings that
share a fine template also share all coarser ones, so there are no false negatives.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize_with_metrics

_BLOCKS = 16

# A mask covers positions [start1, end1) and [start2, end2) of a template of `size` characters.
# gap1 and gap2 are 1 if the wildcard in that block matches zero characters of this string.
# A block without a wildcard is empty and positioned at the end.
_MASK_COLUMNS = [
    "node",
    "edits",
    "size",
    "gap1",
    "gap2",
    "start1",
    "end1",
    "start2",
    "end2",
]
_TEMPLATE_COLUMNS = ["template_high", "template_low"]
_MAX_BLOCK_WIDTH_SQL = "greatest(end1 - start1, end2 - start2)"


def find_min_neighbours(texts_df: DataFrame, edits: Sequence[int]) -> DataFrame:
    """Find each string's minimum neighbour within each edit distance in ``edits`` (0 to 2).

    ``texts_df`` is a materialized table of ``node`` (a unique number), ``scope`` and ``text``.
    Strings are compared only within a scope, by Levenshtein distance over code points. Returns
    ``node``, ``edits`` and ``neighbour`` for nodes that have a lower-numbered neighbour.
    """
    return (
        _find_min_node_per_template(texts_df, edits)
        .groupBy("node", "edits")
        .agg(F.min("leader").alias("neighbour"))
    )


def find_spanning_edges(texts_df: DataFrame, edits: int) -> DataFrame:
    """Return ``node``, ``neighbour`` edges that form the same components as all matching pairs."""
    return (
        _find_min_node_per_template(texts_df, [edits])
        .selectExpr("node", "leader AS neighbour")
        .distinct()
    )


def _find_min_node_per_template(texts_df: DataFrame, edits: Sequence[int]) -> DataFrame:
    """Pair each node with the minimum node of each template it matches, excluding self-matches."""
    if not set(edits) <= {0, 1, 2}:
        raise ValueError("texts can be matched within 0, 1 or 2 edits")
    # A few strings explode into many templates, so repartition across cores even for small inputs.
    spark = texts_df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    block_width = F.expr(_MAX_BLOCK_WIDTH_SQL)
    masks_df = _build_initial_masks(texts_df, edits)
    template_dfs = []
    max_width = texts_df.agg(F.max(F.length("text")) + max(edits)).first()[0] or 0
    while True:
        refined_df = _split_masks(
            masks_df.repartition(num_partitions, "node", "start1", "start2")
        )
        template_dfs.append(_hash_templates(refined_df.filter(block_width <= 1)))
        if max_width <= _BLOCKS:
            break
        coarse_df = with_group_totals(
            _hash_templates(refined_df.filter(block_width > 1)),
            _TEMPLATE_COLUMNS,
            "node",
            lowest=(F.min, "node"),
            highest=(F.max, "node"),
        )
        shared_masks_df, metrics = materialize_with_metrics(
            coarse_df.filter("lowest < highest").select(_MASK_COLUMNS),
            width=F.max(block_width),
        )
        masks_df = shared_masks_df.join(texts_df, "node")
        max_width = metrics["width"] or 0
    min_node_df = with_group_totals(
        union_all(template_dfs), _TEMPLATE_COLUMNS, "node", leader=(F.min, "node")
    )
    return min_node_df.filter("leader < node")


def _build_initial_masks(texts_df: DataFrame, edits: Sequence[int]) -> DataFrame:
    """Build masks whose blocks cover the whole template, one per combination of gaps."""
    gap_structs = [
        f"named_struct('edits', {distance}, 'gap1', {gap1}, 'gap2', {gap2})"
        for distance in edits
        for gap1, gap2 in product(range(1 + (distance > 0)), range(1 + (distance > 1)))
    ]
    size = F.col("size")
    return (
        texts_df.selectExpr(
            "node", "scope", "text", f"inline(array({', '.join(gap_structs)}))"
        )
        .withColumn("size", F.length("text") + F.col("gap1") + F.col("gap2"))
        .filter("size >= edits")
        .withColumns(
            {
                "start1": F.expr("if(edits > 0, 0, size)"),
                "end1": size,
                "start2": F.expr("if(edits > 1, 0, size)"),
                "end2": size,
            }
        )
    )


def _split_masks(masks_df: DataFrame) -> DataFrame:
    """Explode each mask into all combinations of its sub-blocks, preserving wildcard order."""
    for start, end in (("start1", "end1"), ("start2", "end2")):
        step = F.expr(f"greatest(1, int(ceil(({end} - {start}) / {_BLOCKS})))")
        sub_block_starts = F.expr(
            f"sequence({start}, greatest({start}, {end} - 1), step)"
        )
        masks_df = (
            masks_df.withColumn("step", step)
            .withColumn(start, F.explode(sub_block_starts))
            .withColumn(end, F.expr(f"least({start} + step, {end})"))
        )
    # Both wildcards can share a block only if it is at least two characters wide.
    return masks_df.filter(
        "edits < 2 OR start1 < start2 OR (start1 = start2 AND end1 - start1 > 1)"
    )


def _hash_templates(masks_df: DataFrame) -> DataFrame:
    """Replace the text with a 128-bit hash of its unmasked characters and the mask positions."""
    unmasked = F.concat(
        F.expr("left(text, start1)"),
        F.expr("substr(text, end1 - gap1 + 1, start2 - end1)"),
        F.expr("substr(text, end2 - gap1 - gap2 + 1)"),
    )
    template: list[Column | str] = [
        "scope",
        "edits",
        "size",
        "start1",
        "start2",
        unmasked,
    ]
    hash_columns = [
        F.xxhash64(F.lit(name), *template).alias(name) for name in _TEMPLATE_COLUMNS
    ]
    return masks_df.select(*_MASK_COLUMNS, *hash_columns)
