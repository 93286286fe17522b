"""Named Parquet tables under one root directory, with atomic writes.

Each write goes to a new versioned directory of its table, is validated there, and is committed
by writing its schema file::

    <root>/silver/00000001.replace.<token>.<load>/part-*.parquet, _schema.json
    <root>/silver/00000002.append.<token>.<load>/part-*.parquet, _schema.json

A table consists of its latest ``replace`` directory and any later ``append`` directories; a
``patch`` directory supersedes earlier partitions of the same name. A failed load therefore leaves
the table unchanged, a job can overwrite the table it reads, and in-flight readers are unaffected.
Concurrent writes to the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaConflictError
from tallyhouse.operators.columns import quoted
from tallyhouse.sources import files, scratch

_SCHEMA_FILE = "_schema.json"
_GROUP = "group"

Check = Callable[[DataFrame], None]
SchemaRule = Literal["replace", "merge", "keep"]


class _Write(NamedTuple):
    folder: str
    number: int
    mode: str
    load: str


class _TableMetadata(NamedTuple):
    """Table metadata as of a given write, stored in that write's schema file."""

    schema: StructType
    partition_by: str | None
    rows: int | None


def _align_to_schema(
    rows: DataFrame, target_schema: StructType, table: str, may_grow: bool
) -> DataFrame:
    """Match the target column order, appending new columns and filling missing ones with null."""
    source_types = dict(rows.dtypes)
    target_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    conflicts = [
        name
        for name, dtype in target_types.items()
        if source_types.get(name, dtype) != dtype
    ]
    if not may_grow:
        conflicts += sorted(source_types.keys() ^ target_types.keys())
    if conflicts:
        raise SchemaConflictError(
            f"columns differ from those of {table}: {', '.join(conflicts)}"
        )
    return rows.select(
        [
            F.col(name) if name in source_types else F.lit(None).cast(dtype).alias(name)
            for name, dtype in (target_types | source_types).items()
        ]
    )


class Warehouse:
    """The tables stored under ``root``, on any file system shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._group: str | None = None
        self._finished_groups: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space that lasts until the application exits."""
        return cls(spark, scratch.new_folder(spark, "warehouse"))

    @contextmanager
    def together(self) -> Iterator["Warehouse"]:
        """Open a transaction that reads its own writes and commits them if the block succeeds."""
        if self._group:
            yield self
            return
        transaction = self.published()
        transaction._group = f"{_GROUP}{uuid.uuid4().hex[:12]}"
        yield transaction
        files.write_text(self.spark, self._group_file(transaction._group), "")

    def published(self) -> "Warehouse":
        """Return a handle outside any transaction, for reports that must survive a rollback."""
        committed_view = copy(self)
        committed_view._group = None
        return committed_view

    def tables(self) -> list[str]:
        """Return the names of all stored tables."""
        schema_files = files.find(self.spark, f"{self.root}/*/*/{_SCHEMA_FILE}")
        return sorted(
            filter(self.exists, {path.split("/")[-3] for path in schema_files})
        )

    def version(self, table: str) -> int:
        """Return the number of committed writes to the table, or 0 if it doesn't exist."""
        writes = self._writes(table)
        return writes[-1].number if writes else 0

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version(table) > 0

    def loads(self, table: str) -> list[str]:
        """Return each committed write's load name in order, or an empty string if unnamed."""
        return [write.load for write in self._writes(table)]

    def has_load(self, table: str, load: str) -> bool:
        """Return whether this load was committed, even if it has since been overwritten."""
        return load in self.loads(table)

    def row_count(self, table: str) -> int:
        """Return the row count recorded at write time, or 0 if the table doesn't exist."""
        writes = self._writes(table)
        recorded_count = self._shape(writes[-1]).rows if writes else 0
        return self.read(table).count() if recorded_count is None else recorded_count

    def partitions(self, table: str) -> list[str]:
        """Return the table's partition values, parsed from its directory names."""
        return sorted(self._by_partition(self._current(table)))

    def superseded(self, table: str) -> list[str]:
        """List superseded directories for a retention job to remove. They are never deleted here."""
        active_writes = self._current(table)
        partition_paths = {
            path
            for w in active_writes
            for path in files.find(self.spark, f"{w.folder}/*=*")
        }
        stale_paths = partition_paths.difference(
            *self._by_partition(active_writes).values()
        )
        return [
            w.folder for w in self._writes(table) if w not in active_writes
        ] + sorted(stale_paths)

    def read(
        self,
        table: str,
        only: str | None = None,
        without: str | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read the current snapshot. ``only`` selects one named load and ``without`` excludes one.

        If ``partitions`` is given, all other partitions are pruned before their files are listed.
        """
        writes = self._current(table)
        if not writes:
            raise LookupError(f"no table {table} under {self.root}")
        paths = [
            w.folder for w in writes if only in (None, w.load) and without != w.load
        ]
        metadata = self._shape(writes[-1])
        if partitions is not None and not metadata.partition_by:
            raise SchemaConflictError(f"{table} is not partitioned")
        if partitions is not None or any(write.mode == "patch" for write in writes):
            partition_paths = chain(*self._by_partition(writes, partitions).values())
            paths = [
                path for path in partition_paths if path.rpartition("/")[0] in paths
            ]
        return self._scan(table, paths, metadata)

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        schema: SchemaRule = "replace",
        partition_by: str | None = None,
        load: str = "",
        check: Check | None = None,
    ) -> None:
        """Overwrite the table, creating it if needed.

        ``schema`` controls whether the stored schema is replaced, kept (mismatches are rejected)
        or merged (columns are added but never dropped). ``check`` validates the written rows
        before the commit and can raise to abort it.
        """
        if schema != "replace" and (writes := self._writes(table)):
            rows = _align_to_schema(
                rows, self._shape(writes[-1]).schema, table, may_grow=schema == "merge"
            )
        self._publish(table, "replace", rows, partition_by, load, check)

    def append(
        self,
        table: str,
        rows: DataFrame,
        load: str = "",
        check: Check | None = None,
        partition_by: str | None = None,
    ) -> None:
        """Append to a table, or create it with ``partition_by``. Named loads are idempotent."""
        writes = self._writes(table)
        if load and any(write.load == load for write in writes):
            return
        if writes:
            target_schema, partition_by, _ = self._shape(writes[-1])
            rows = _align_to_schema(rows, target_schema, table, may_grow=False)
        self._publish(table, "append", rows, partition_by, load, check)

    def upsert(
        self, table: str, updates_df: DataFrame, keys: Sequence[str], load: str = ""
    ) -> None:
        """Update rows that match on ``keys`` and insert the rest, using null-safe equality.

        This rewrites the whole table, so use it for summaries rather than transaction-level data.
        """
        if self.exists(table):
            target_df, updates_df = self.read(table), scratch.materialize(updates_df)
            join_condition = [
                target_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            updates_df = target_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)
        self.replace(table, updates_df.hint("rebalance"), schema="keep", load=load)

    def replace_partitions(
        self, table: str, rows: DataFrame, column: str, load: str = ""
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writes = self._writes(table)
        if not writes or (metadata := self._shape(writes[-1])).partition_by != column:
            raise SchemaConflictError(f"{table} is not partitioned by {column}")
        self._publish(
            table,
            "patch",
            _align_to_schema(rows, metadata.schema, table, may_grow=False),
            column,
            load,
        )

    def retype(self, table: str, column: str, new_type: str) -> None:
        """Cast a stored column to a new type, preserving all rows and the column order."""
        df = self.read(table).withColumn(column, F.col(column).cast(new_type))
        self.replace(
            table, df, partition_by=self._shape(self._writes(table)[-1]).partition_by
        )

    def _publish(
        self,
        table: str,
        mode: str,
        rows: DataFrame,
        partition_by: str | None,
        load: str,
        check: Check | None = None,
    ) -> None:
        if not re.fullmatch(r"[\w-]*", load):
            raise ValueError(
                f"a load name holds only letters, digits, '_' and '-': {load!r}"
            )
        version = self.version(table) + 1
        token = self._group or uuid.uuid4().hex[:8]
        write_path = f"{self.root}/{table}/{version:08d}.{mode}.{token}.{load}".rstrip(
            "."
        )
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        files.write_parquet(
            observed_df,
            write_path,
            [partition_by] if partition_by else [],
            compact=True,
        )
        metadata = _TableMetadata(rows.schema, partition_by, observation.get["rows"])
        if check:
            check(self._scan(table, [write_path], metadata))
        retained_count = 0 if mode == "replace" else self.row_count(table)
        if mode == "patch":
            existing_partitions = self._by_partition(self._current(table))
            written_partitions = self._by_partition(
                [_Write(write_path, version, mode, load)]
            )
            stale_paths = [
                path
                for value in written_partitions
                for path in existing_partitions.get(value, [])
            ]
            retained_count -= self._scan(table, stale_paths, metadata).count()
        payload = rows.schema.jsonValue() | {
            "partition_by": partition_by,
            "rows": retained_count + metadata.rows,
        }
        files.write_text(
            self.spark, f"{write_path}/{_SCHEMA_FILE}", json.dumps(payload)
        )

    def _group_file(self, transaction_id: str) -> str:
        return f"{self.root}/_groups/{transaction_id}"

    def _counts(self, token: str) -> bool:
        """Return whether a write is visible: standalone, in this transaction or in a committed one."""
        if (
            token.startswith(_GROUP)
            and token != self._group
            and token not in self._finished_groups
        ):
            if not files.exists(self.spark, self._group_file(token)):
                return False
            self._finished_groups.add(token)
        return True

    def _writes(self, table: str) -> list[_Write]:
        writes = []
        for schema_file in files.find(
            self.spark, f"{self.root}/{table}/*/{_SCHEMA_FILE}"
        ):
            write_path = schema_file.rpartition("/")[0]
            version, mode, token, *load = write_path.rpartition("/")[2].split(".")
            if self._counts(token):
                writes.append(_Write(write_path, int(version), mode, "".join(load)))
        return writes

    def _current(self, table: str) -> list[_Write]:
        writes = self._writes(table)
        base_version = max(
            (write.number for write in writes if write.mode == "replace"), default=0
        )
        return [write for write in writes if write.number >= base_version]

    def _by_partition(
        self, writes: Sequence[_Write], values: Collection | None = None
    ) -> dict[str, list[str]]:
        """Map each partition value to its active directories after applying ``writes``."""
        paths_by_value = {}
        pattern = "*" if values is None else "{" + ",".join(map(str, values)) + "}"
        for write in writes:
            for path in files.find(self.spark, f"{write.folder}/*={pattern}"):
                value = path.rpartition("=")[2]
                paths_by_value[value] = (
                    [path]
                    if write.mode == "patch"
                    else [*paths_by_value.get(value, []), path]
                )
        return paths_by_value

    def _shape(self, write: _Write) -> _TableMetadata:
        payload = json.loads(
            files.read_text(self.spark, f"{write.folder}/{_SCHEMA_FILE}")
        )
        return _TableMetadata(
            StructType.fromJson(payload),
            payload.get("partition_by"),
            payload.get("rows"),
        )

    def _scan(
        self, table: str, paths: Sequence[str], metadata: _TableMetadata
    ) -> DataFrame:
        reader = self.spark.read.schema(metadata.schema)
        if metadata.partition_by:
            # Spark otherwise rejects partitions spread across multiple parent directories.
            reader.option("ignoreInvalidPartitionPaths", True)
            reader.option("basePath", f"{self.root}/{table}")
        return reader.parquet(*paths).selectExpr(*map(quoted, metadata.schema.names))
