"""Narrow transformations and column helpers. None of them triggers a shuffle."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It doesn't push through a generator, so a single-row generator acts as a barrier.
    """
    values = F.struct([value.alias(name) for name, value in columns.items()])
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(values)))


def with_missing_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given types."""
    existing = set(rows.columns)
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in existing
    }
    return rows.withColumns(missing) if missing else rows


def trim_text_columns(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from all string columns."""
    return rows.withColumns(
        {name: F.trim(name) for name, dtype in rows.dtypes if dtype == "string"}
    )


def first_match(cases: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining_cases = cases.items()
    match = F.when(condition, name)
    for name, condition in remaining_cases:
        match = match.when(condition, name)
    return match


def is_one_of(expression: str, values: Collection[int] | Collection[date]) -> Column:
    """Like ``isin``, but built in one call to the JVM and unaffected by its time zone."""
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
    ]
    return (
        F.expr(f"{expression} IN ({', '.join(literals)})") if values else F.lit(False)
    )


def unpivot(
    rows: DataFrame,
    values: Mapping[str, Column],
    output_names: Sequence[str],
    *id_columns: str,
) -> DataFrame:
    """Unpivot each row into one row per named value; ``output_names`` names the two new columns."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return rows.select(
        F.stack(F.lit(len(values)), *stack_args).alias(*output_names), *id_columns
    )


def make_temp_column_names(rows: DataFrame, *candidates: str) -> list[str]:
    """Return temporary column names, prefixed with underscores as needed to avoid collisions."""
    existing = {name.lower() for name in rows.columns}
    while not existing.isdisjoint(candidates):
        candidates = tuple(f"_{name}" for name in candidates)
    return list(candidates)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots or spaces."""
    return "`{}`".format(name.replace("`", "``"))


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: eight bytes per value, plus variable-length data."""
    return F.expr(_fields_size_sql("", schema))


def _fields_size_sql(prefix: str, fields: StructType) -> str:
    size_exprs = (
        _value_size_sql(prefix + quoted(field.name), field.dataType) for field in fields
    )
    return " + ".join(["8L", *size_exprs])


def _value_size_sql(value_sql: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        return f"8 + ifnull(octet_length({value_sql}), 0)"
    if isinstance(dtype, StructType):
        return _fields_size_sql(f"{value_sql}.", dtype)
    if isinstance(dtype, ArrayType):
        element_size = _value_size_sql("each", dtype.elementType)
        return f"8 + ifnull(aggregate({value_sql}, 8L, (bytes, each) -> bytes + {element_size}), 0)"
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _value_size_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    return "8"
