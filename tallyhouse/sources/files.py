"""Parquet writing and file utilities that Spark lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader

# A row group is the unit of read parallelism and data skipping. Transactions compress so well
# that the default size limit would put over ten million rows in a single group.
_ROWS_PER_GROUP = 125_000

# Snappy leaves hex keys at one byte per digit. Zstandard halves that, and Parquet v2 encodings
# store string lengths separately from the string data.
_COMPACT_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "v2",
}

# By default, a stream ignores files over a week older than the newest, which can skip moved files.
_MAX_FILE_AGE = "365000d"


def stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age, reading about ``max_bytes`` per batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> None:
    """Write Parquet to a folder that must not exist. ``compact`` trades CPU for smaller files."""
    writer = rows.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP)
    if compact:
        writer = writer.options(**_COMPACT_OPTIONS)
    writer.partitionBy(*partition_by).parquet(folder)


def _java_class(spark: SparkSession, name: str):
    # Use the fully qualified name; resolving each package in turn would rescan all Spark JARs.
    return getattr(spark._jvm, name)


def _resolve_path(spark: SparkSession, path):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _make_unique_folder(spark: SparkSession, parent_dir: str, purpose: str):
    file_system, hadoop_path = _resolve_path(
        spark, f"{parent_dir}/tallyhouse-{purpose}-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    """Create a uniquely named folder that is deleted on JVM exit. The parent is kept."""
    file_system, hadoop_path = _make_unique_folder(spark, parent_dir, purpose)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(
    spark: SparkSession, parent_dir: str, purpose: str
) -> Iterator[str]:
    """Yield a uniquely named folder that is deleted on context exit. The parent is kept."""
    file_system, hadoop_path = _make_unique_folder(spark, parent_dir, purpose)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not exist, but its parent folder must."""
    file_system, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    file_system, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def fits_size_limit(table: DataFrame, byte_budget: int) -> bool:
    """Return whether the DataFrame's input files total at most ``byte_budget`` bytes.

    Returns False if there are no input files, since the size is then unknown.
    """
    spark = table.sparkSession
    # Keep the array in the JVM so that only the first few paths are fetched for a large table.
    uris = table._jdf.inputFiles()
    if not uris:
        return False
    for uri in map(_java_class(spark, "java.net.URI"), uris):
        file_system, hadoop_path = _resolve_path(spark, uri)
        byte_budget -= file_system.getFileStatus(hadoop_path).getLen()
        if byte_budget < 0:
            return False
    return True
