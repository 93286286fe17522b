"""Repair CSV files whose layout differs from the declared schema of their source.

Bronze maps fields by position, so swapped columns silently put city values in the card column, and
semicolon-delimited lines are lost. Loads realign such files when ``bind_by_header`` is enabled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank_line, replace_values
from tallyhouse.operators.columns import with_columns_no_pushdown
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.conform import conform, is_accepted
from tallyhouse.settings import DEFAULTS, HEADER_ALIASES, SOURCES, Settings, Source
from tallyhouse.sources.csv_exports import (
    normalize_header_fields,
    declared_columns,
    parse_lines,
    split_fields,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table


def _fields(line: Column, declared_cols: Column) -> Column:
    """Split a line on commas, or on semicolons if only that yields enough fields."""
    comma_fields = split_fields(line)
    semicolon_fields = split_fields(line, ";")
    quoted_fields = F.transform(
        semicolon_fields,
        lambda field: F.regexp_replace(field, r'(?s)\A([^"]*,[^"]*)\z', '"$1"'),
    )
    expected_count = F.size(declared_cols)
    needs_semicolons = (F.size(comma_fields) < expected_count) & (
        F.size(semicolon_fields) >= expected_count
    )
    return F.when(line.contains(";") & needs_semicolons, quoted_fields).otherwise(
        comma_fields
    )


def _parse_headers(lines_df: DataFrame, declared_cols: Column) -> DataFrame:
    """Return the header of each ``file`` and the positions (``places``) of its declared columns.

    ``places`` is null if the positions already match the schema, or if the header lacks a column.
    """
    first_line = F.min(F.struct("line_no", "line_text")).alias("header")
    header_names = normalize_header_fields(
        _fields(F.col("header.line_text"), declared_cols)
    )
    header_names = F.transform(
        header_names, lambda name: replace_values(name, HEADER_ALIASES)
    )
    positions = F.transform(
        declared_cols, lambda name: F.array_position(header_names, name).cast("int")
    )
    is_reordered = (F.array_min(positions) > 0) & (
        positions != F.sequence(F.lit(1), F.size(declared_cols))
    )
    return (
        lines_df.groupBy("file", "source_system")
        .agg(first_line)
        .select("file", "header", F.when(is_reordered, positions).alias("places"))
    )


def realign_lines(
    lines_df: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Return non-blank lines of known sources, with ``line_text`` comma-delimited in schema order.

    Adds ``as_sent`` (the original text) and ``is_header`` (true for a file's first line). Headers
    repeated later in a file are blanked so that loads don't parse them as transactions.
    """
    declared_cols = declared_columns(sources)
    original_text = F.col("as_sent")
    non_blank_df = lines_df.filter(
        declared_cols.isNotNull() & ~is_blank_line(F.col("line_text"))
    )
    non_blank_df = non_blank_df.withColumn(
        "file", F.concat_ws("/", "source_system", "file_name")
    )
    split_df = with_columns_no_pushdown(
        lookup_join(
            non_blank_df,
            materialize(_parse_headers(non_blank_df, declared_cols)),
            "file",
        ),
        as_sent=F.col("line_text"),
        fields=_fields(F.col("line_text"), declared_cols),
    )
    reordered_fields = F.transform(
        "places", lambda position: F.try_element_at("fields", position)
    )
    repaired_text = F.array_join(
        F.coalesce(reordered_fields, "fields"), ",", null_replacement=""
    )
    is_header = F.col("line_no") == F.col("header.line_no")
    is_repeated_header = ~is_header & (
        F.lower(original_text) == F.lower("header.line_text")
    )
    return split_df.withColumns(
        {
            "line_text": F.when(is_repeated_header, "").otherwise(repaired_text),
            "is_header": is_header,
        }
    ).select(*lines_df.columns, "as_sent", "is_header")


def build_repair_report(
    lines_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each file's data lines, changed lines, and valid rows before and after realignment."""
    data_df = materialize(
        realign_lines(lines_df, settings.sources).filter("NOT is_header")
    )

    def count_accepted(text_col: str) -> DataFrame:
        bronze = parse_lines(
            data_df.withColumn("line_text", F.col(text_col)), settings.sources
        )
        conformed_df = conform(bronze, settings).withColumnRenamed(
            "_source_file", "file_name"
        )
        return conformed_df.groupBy("source_system", "file_name").agg(
            F.count_if(is_accepted()).alias(text_col)
        )

    file_keys = ["source_system", "file_name"]
    changes_df = data_df.groupBy(file_keys).agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("line_text") != F.col("as_sent")).alias("changed_lines"),
    )
    return (
        changes_df.join(count_accepted("as_sent"), file_keys)
        .join(count_accepted("line_text"), file_keys)
        .withColumnsRenamed(
            {"as_sent": "accepted_as_sent", "line_text": "accepted_realigned"}
        )
    )


def csv_realignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived file using its own header and delimiter, and report the rows recovered."""
    return build_repair_report(read_table(spark, data_dir, "export_lines"))
