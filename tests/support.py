"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.settings import SOURCES
from tallyhouse.sources import files
from tallyhouse.statements import Statements

INPUT_TABLES = [
    *[source.name for source in SOURCES],
    "export_lines",
    "staging_ecom_data",
    "stored_dim_card",
    "stored_dim_location",
    "stored_dim_status",
]

STAGING_SCHEMA = (
    "user_id string, product_id string, category string, price decimal(18,2), "
    "discount_in_percent int, final_price decimal(18,2), payment_method string, "
    "purchase_date string"
)
LINES_SCHEMA = (
    "file_name string, line_no bigint, source_system string, delivered_at timestamp, "
    "line_text string"
)
HEADER = "status,time,card_type,city,amount,id"


def ingestion_timestamp(day: int) -> datetime:
    """Return 02:00 UTC on the given day of January 2025."""
    return datetime(2025, 1, day, 2, tzinfo=UTC)


def make_transaction(**overrides) -> dict:
    """Build a valid ``trx_extra_10k`` row. Override the time format and types for other sources."""
    return {
        "id": "7",
        "status": "success",
        "time": "2024-03-09 05:04:00",
        "card_type": "nano",
        "city": "Qom",
        "amount": "12.5",
        "_source_file": "first.csv",
        "ingested_at": ingestion_timestamp(1),
    } | overrides


def make_export_lines(file_name: str, source: str, day: int, *lines: str) -> list[dict]:
    """Build the ``export_lines`` rows for one CSV file."""
    metadata = {
        "file_name": file_name,
        "source_system": source,
        "delivered_at": ingestion_timestamp(day),
    }
    return [
        metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def write_csv(landing_dir: Path, file_name: str, *lines: str) -> str:
    """Write a ``trx_10k`` CSV file under the landing directory and return that directory."""
    for source in SOURCES:
        (landing_dir / source.name).mkdir(parents=True, exist_ok=True)
    (landing_dir / "trx_10k" / file_name).write_text("\n".join([HEADER, *lines]))
    return str(landing_dir)


def frame(spark, rows, schema: str):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def make_bronze_tables(spark, *trx_extra_rows: dict, **rows_by_source) -> dict:
    """Build a bronze DataFrame for each source. Positional rows go to ``trx_extra_10k``."""
    rows_by_source["trx_extra_10k"] = trx_extra_rows
    lineage_schema = "_source_file string, ingested_at timestamp"
    return {
        source.name: frame(
            spark,
            rows_by_source.get(source.name, []),
            f"{source.schema}, {lineage_schema}",
        )
        for source in SOURCES
    }


def values(df, *columns) -> list:
    """Collect sorted values, as scalars if exactly one column is named and as tuples otherwise."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_data_folder(
    target_dir: Path, source_dir: Path, extra_rows: dict | None
) -> str:
    """Copy the input tables with ``extra_rows`` appended, or only their schemas if it is None."""
    for name in INPUT_TABLES:
        table = pyarrow.parquet.read_table(source_dir / f"{name}.parquet")
        if extra_rows is None:
            table = table.schema.empty_table()
        else:
            extra_table = pyarrow.Table.from_pylist(
                extra_rows.get(name, []), table.schema
            )
            table = pyarrow.concat_tables([table, extra_table])
        pyarrow.parquet.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


class JobResults:
    """Lazily computed job results, cached per job and data folder."""

    def __init__(self, spark, jobs, data_dirs):
        self._spark = spark
        self._jobs = jobs
        self._data_dirs = data_dirs
        self._computed = {}

    def _compute(self, job, folder):
        if (job, folder) not in self._computed:
            result_df = self._jobs[job](self._spark, self._data_dirs[folder])
            self._computed[job, folder] = result_df, result_df.toArrow().to_pylist()
        return self._computed[job, folder]

    def rows(self, job: str, folder: str = "odd") -> list[dict]:
        return self._compute(job, folder)[1]

    def frame(self, job: str, folder: str = "odd"):
        return self._compute(job, folder)[0]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return pyarrow.table(connection.sql(sql)).to_pylist()


def run_sql_file(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL files in DuckDB and return its rows."""
    return run_sql(data_dir, Statements().standalone(name))


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.9g}"
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equal columns and row multisets, comparing floats to nine significant digits."""
    actual, expected = (
        Counter(
            tuple((name, _normalize_value(value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a failure partway through a load."""


@contextmanager
def crash_before_publishing(table: str):
    """Fail the table's next write after its data is written but before it is committed."""
    original_write_text = files.write_text
    attempts = count()

    def fail_once(spark, path, text):
        if f"/{table}/" in path and next(attempts) == 0:
            raise SimulatedCrash(table)
        original_write_text(spark, path, text)

    with mock.patch.object(files, "write_text", fail_once), pytest.raises(
        Exception, match=table
    ):
        yield
