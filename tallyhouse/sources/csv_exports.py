"""Read and write CSV exports in a landing folder with one subfolder per source.

Exports may also be archived as a table with one row per line (``source_system``, ``file_name``,
``line_no``, ``delivered_at``, ``line_text``). :func:`create_landing_folder` converts that table
back into files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank_line
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.settings import Source
from tallyhouse.sources import files
from tallyhouse.sources.files import Reader

# Quotes are escaped by doubling, as in RFC 4180; backslashes are treated literally.
_LINE_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
_CSV_OPTIONS = {"header": True, "recursiveFileLookup": True, **_LINE_OPTIONS}
_QUOTED_PATTERN = r'(?s)\A"(.*)"\z'

_LINES_PER_CHUNK = 1_000_000
_CHUNK_FOLDER_PATTERN = r"/piece=([0-9a-f]{64})_-?\d+/"
_DELIVERIES = "deliveries"


def read_exports(reader: Reader, landing_dir: str, source: Source) -> DataFrame:
    """Read a source's CSV files with its declared schema, adding file path and ingestion time.

    Fields are mapped by position. Missing or malformed fields become null.
    """
    reader = reader.schema(source.schema).options(**_CSV_OPTIONS)
    return _with_lineage(reader.csv(f"{landing_dir}/{source.name}"))


def read_lines(reader: Reader, landing_dir: str, source: Source) -> DataFrame:
    """Read a source's files as raw ``line_text``, adding file path and ingestion time."""
    lines_df = reader.option("recursiveFileLookup", True).text(
        f"{landing_dir}/{source.name}"
    )
    with_offset_df = lines_df.withColumn(
        "split_start", F.col("_metadata.file_block_start")
    )
    return _with_lineage(with_offset_df).withColumnRenamed("value", "line_text")


def _with_lineage(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_source_file": F.col("_metadata.file_path"),
            "ingested_at": F.current_timestamp(),
        }
    )


def parse_line(source: Source) -> Column:
    """Parse ``line_text`` with the same schema and parsing options as the source's files."""
    return F.from_csv("line_text", source.schema, _LINE_OPTIONS)


def parse_lines(
    data_lines_df: DataFrame, sources: Sequence[Source]
) -> dict[str, DataFrame]:
    """Parse archived non-header lines into bronze DataFrames by source, without writing files."""
    return {
        source.name: data_lines_df.filter(F.col("source_system") == source.name).select(
            F.inline(F.array(parse_line(source))),
            F.col("file_name").alias("_source_file"),
            F.col("delivered_at").alias("ingested_at"),
        )
        for source in sources
    }


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split a line into fields. Quoted fields may contain the delimiter and keep their quotes."""
    field_pattern = rf'{delimiter}((?:"[^"]*+")*+[^{delimiter}]*+)'
    return F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern), 1
    )


def normalize_header_fields(header_fields: Column) -> Column:
    """Unquote, trim and lowercase header fields."""
    return F.transform(
        header_fields,
        lambda field: F.lower(F.trim(F.regexp_replace(field, _QUOTED_PATTERN, "$1"))),
    )


def declared_columns(sources: Sequence[Source]) -> Column:
    """Return the declared column names for the row's ``source_system``, or null if unknown."""
    source_names = F.lit([source.name for source in sources])
    column_names = F.lit([list(source.columns) for source in sources])
    return F.try_element_at(
        F.map_from_arrays(source_names, column_names), "source_system"
    )


def _delivery_hash() -> Column:
    return F.sha2(F.concat_ws("/", F.unix_micros("delivered_at"), "file_name"), 256)


def write_deliveries(lines_df: DataFrame, landing_dir: str) -> None:
    """Write the landing folder's lookup table from delivery hash to file name and delivery time."""
    deliveries_df = lines_df.groupBy("file_name", "delivered_at").count()
    files.write_parquet(
        deliveries_df.withColumn("_delivery", _delivery_hash()),
        f"{landing_dir}/{_DELIVERIES}",
    )


def write_csv_chunks(
    lines_df: DataFrame,
    folder: str,
    group_by: Sequence[str] = (),
    lines_per_piece: int = _LINES_PER_CHUNK,
) -> None:
    """Write archived lines as CSV files, partitioned by ``group_by`` and source.

    Large files are split into chunks that are written in parallel, each starting with the file's
    header. File names can be arbitrarily long, so chunk folders are named by delivery hash.
    """
    chunk_id = F.concat_ws(
        "_", _delivery_hash(), F.floor(F.col("line_no") / lines_per_piece)
    )
    partition_cols = [*group_by, "source_system", "piece"]
    lines_df = lines_df.withColumn("piece", chunk_id)
    first_lines_df = (
        lines_df.filter(~is_blank_line(F.col("line_text")))
        .groupBy(*partition_cols, "file_name")
        .agg(F.min(F.struct("line_no", "line_text")).alias("opening"))
    )
    header = F.min("opening").over(Window.partitionBy("source_system", "file_name"))
    repeated_headers_df = (
        first_lines_df.withColumn("header", header)
        .filter("header.line_no < opening.line_no")
        .select(*partition_cols, "header.*")
    )
    (
        lines_df.select(*partition_cols, "line_no", "line_text")
        .unionByName(repeated_headers_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def create_landing_folder(
    lines_df: DataFrame,
    landing_dir: str,
    sources: Sequence[Source],
    lines_per_piece: int = _LINES_PER_CHUNK,
) -> None:
    """Create a landing folder from archived lines. Lines from unlisted sources are ignored."""
    spark = lines_df.sparkSession
    source_names = [source.name for source in sources]
    source_lines_df = lines_df.filter(F.col("source_system").isin(source_names))
    chunks_dir = f"{landing_dir}/pieces"
    run_concurrently(
        spark,
        lambda: write_csv_chunks(source_lines_df, chunks_dir, (), lines_per_piece),
        lambda: write_deliveries(source_lines_df, landing_dir),
    )
    for name in source_names:
        for partition_dir in files.find(spark, f"{chunks_dir}/source_system={name}"):
            files.move(spark, partition_dir, f"{landing_dir}/{name}")
        files.make_folder(spark, f"{landing_dir}/{name}")


def restore_delivery_lineage(df: DataFrame, landing_dir: str) -> DataFrame:
    """Restore the original file name and delivery time for rows from files rebuilt from an archive.

    Rows from files added directly to the landing folder keep their path and ingestion time.
    """
    spark = df.sparkSession
    if not files.exists(spark, f"{landing_dir}/{_DELIVERIES}/*.parquet"):
        return df
    schema = "_delivery string, file_name string, delivered_at timestamp, count long"
    deliveries_df = spark.read.schema(schema).parquet(f"{landing_dir}/{_DELIVERIES}")
    keyed_df = df.withColumn(
        "_delivery", F.regexp_extract("_source_file", _CHUNK_FOLDER_PATTERN, 1)
    )
    lineage_cols = {
        "_source_file": F.coalesce("file_name", "_source_file"),
        "ingested_at": F.coalesce("delivered_at", "ingested_at"),
    }
    joined_df = lookup_join(
        keyed_df, deliveries_df.drop("count"), "_delivery", counts=deliveries_df
    )
    return joined_df.withColumns(lineage_cols).select(df.columns)
