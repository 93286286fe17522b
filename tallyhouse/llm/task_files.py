"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. These rows are saved
as the folder's manifest, and Spark commits only one attempt per task. Orphaned files from a lost
executor are therefore never listed, and a folder without a manifest is incomplete.
"""

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import write_parquet

_MANIFEST_NAME = "manifest"
_BUFFER_BYTES = 2**20


def make_task_file_name(extension: str = "") -> str:
    """Return a file name that sorts by partition id and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{extension}"


def _resolve_filesystem(path: str, mapped: bool = False) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=mapped), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def create(folder: str, name: str) -> NativeFile:
    """Open a new file for sequential writing."""
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    return file_system.open_output_stream(f"{location}/{name}", None, _BUFFER_BYTES)


def open_random_access(path: str, mapped: bool = False) -> NativeFile:
    """Open a file for random-access reads. On a mounted file system, ``mapped`` memory-maps it."""
    file_system, location = _resolve_filesystem(path, mapped)
    return file_system.open_input_file(location)


def write_manifest(files: DataFrame, folder: str) -> None:
    """Write the manifest, marking the folder as complete. Fails if a manifest already exists."""
    write_parquet(files, f"{folder}/{_MANIFEST_NAME}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed folder's manifest, which has one row per file or set of files."""
    return spark.read.parquet(f"{folder}/{_MANIFEST_NAME}")
