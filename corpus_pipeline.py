"""Turn raw documents into balanced training shards using five ``tallyhouse.llm`` stages.

Each stage consumes the full output of the previous one. All but the last return the input columns
unchanged. Handling of nulls, ties and duplicate rows is documented on each stage's operator, and
every stage accepts an empty table.

    spark-submit corpus_pipeline.py TABLES_FOLDER RESULTS_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.mixing import resample
from tallyhouse.llm.quality import drop_repetitive
from tallyhouse.llm.queries import RECIPE, NUM_SHARDS
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources import scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by the recipe's weights, emitting a document once per epoch that samples it."""
    return resample(docs, RECIPE)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``byte_offset``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a Parquet table named after it, to the shared scratch directory or to the
    warehouse at ``location``. Rerunning with the same ``location`` skips completed stages.
    """
    warehouse = Warehouse(spark, location) if location else Warehouse.temporary(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not warehouse.exists(name):
            with scratch.scope(spark):
                warehouse.replace(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(
        SparkSession.builder.config("spark.ui.enabled", False).getOrCreate(),
        *sys.argv[1:]
    )
