"""Tests for warehouse tables, scratch storage and CSV landing folders."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaConflictError, ValidationError
from tallyhouse.plans.bronze import load_bronze, stored_bronze
from tallyhouse.session import run_concurrently
from tallyhouse.settings import SOURCES
from tallyhouse.sources import csv_exports, scratch
from tests.support import (
    HEADER,
    LINES_SCHEMA,
    make_export_lines,
    frame,
    ingestion_timestamp,
    values,
    write_csv,
)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_failed_or_rejected_write_preserves_existing_rows(spark, warehouse):
    def reject_write(written_df):
        raise ValidationError(f"{written_df.count()} rows are too many")

    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(9).select(
        F.expr("if(id < 8, id, raise_error('broken')) AS id")
    )
    with pytest.raises(PySparkException, match="broken"):
        warehouse.replace("numbers", failing_df)
    with pytest.raises(ValidationError, match="5 rows"):
        warehouse.append("numbers", spark.range(5), check=reject_write)
    assert values(warehouse.read("numbers"), "id") == [0, 1]
    assert warehouse.version("numbers") == 1


def test_rewriting_table_from_itself_keeps_previous_snapshot_readable(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    warehouse.retype("numbers", "id", "string")
    assert values(warehouse.read("numbers"), "id") == ["0", "1"]
    assert values(snapshot_df, "id") == [0, 1]
    assert len(warehouse.superseded("numbers")) == 1


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id, start_id in (("monday", 0), ("tuesday", 1), ("monday", 2)):
        warehouse.append("numbers", spark.range(start_id, start_id + 1), load_id)
    assert values(warehouse.read("numbers"), "id") == [0, 1]
    assert values(warehouse.read("numbers", only="tuesday"), "id") == [1]
    assert values(warehouse.read("numbers", without="tuesday"), "id") == [0]
    with pytest.raises(ValueError):
        warehouse.append("numbers", spark.range(1), "../elsewhere")


def test_load_is_not_reapplied_after_table_overwrite(spark, warehouse):
    warehouse.append("numbers", spark.range(3), "monday")
    warehouse.replace("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(3), "monday")
    assert values(warehouse.read("numbers"), "id") == [0]
    assert values(warehouse.read("numbers", only="monday"), "id") == []


def test_replace_enforces_merges_or_overwrites_schema(spark, warehouse):
    warehouse.replace(
        "things", frame(spark, [(1, "x")], "a int, b string"), schema="keep"
    )
    new_schema_df = frame(spark, [(3.0, 2)], "c double, a int")
    with pytest.raises(SchemaConflictError):
        warehouse.replace("things", new_schema_df, schema="keep")
    with pytest.raises(SchemaConflictError):
        warehouse.replace("things", frame(spark, [("2",)], "a string"), schema="merge")
    warehouse.replace("things", new_schema_df, schema="merge")
    assert values(warehouse.read("things")) == [(2, None, 3.0)]
    warehouse.replace("things", new_schema_df)
    assert warehouse.read("things").columns == ["c", "a"]


def test_upsert_matches_null_keys(spark, warehouse):
    for rows in ([(None, 1), ("a", 1)], [(None, 2), ("b", 2)]):
        warehouse.upsert("totals", frame(spark, rows, "key string, total int"), ["key"])
    assert values(warehouse.read("totals")) == [("a", 1), ("b", 2), (None, 2)]


def test_replace_partitions_requires_partitioned_table(spark, warehouse):
    initial_df = frame(spark, [(1, "old"), (2, "old")], "day int, state string")
    updates_df = frame(spark, [(2, "new")], "day int, state string")
    warehouse.replace("days", initial_df)
    with pytest.raises(SchemaConflictError):
        warehouse.replace_partitions("days", updates_df, "day")
    warehouse.replace("days", initial_df, partition_by="day")
    warehouse.replace_partitions("days", updates_df, "day")
    assert values(warehouse.read("days")) == [(1, "old"), (2, "new")]


def test_append_and_replace_partitions_maintain_partitioning_and_row_count(
    spark, warehouse
):
    def make_days_df(state, *days):
        return frame(spark, [(day, state) for day in days], "day int, state string")

    warehouse.append("days", make_days_df("first", 1, 2, None), partition_by="day")
    warehouse.append("days", make_days_df("second", 2, 3), "second")
    snapshot_df = warehouse.read("days")
    warehouse.replace_partitions("days", make_days_df("third", 2, 4), "day")
    warehouse.append("days", make_days_df("nothing"))
    warehouse.append("days", make_days_df("fourth", 2))
    expected = [(1, "first"), (2, "fourth"), (2, "third"), (3, "second"), (4, "third")]
    assert values(warehouse.read("days")) == [*expected, (None, "first")]
    assert values(warehouse.read("days", only="second")) == [(3, "second")]
    assert (warehouse.row_count("days"), snapshot_df.count()) == (6, 5)
    assert [folder[-5:] for folder in warehouse.superseded("days")] == ["day=2"] * 2


def test_multi_table_transaction_is_atomic(spark, warehouse):
    def write_both_tables(txn):
        txn.replace("old", spark.range(2))
        txn.append("new", txn.read("old"))
        assert txn.read("new").count() == 2
        assert (warehouse.tables(), warehouse.read("old").count()) == (["old"], 1)

    warehouse.replace("old", spark.range(1))
    with pytest.raises(ValidationError), warehouse.together() as txn:
        write_both_tables(txn)
        raise ValidationError
    with warehouse.together() as txn:
        write_both_tables(txn)
    assert [warehouse.read(table).count() for table in warehouse.tables()] == [2, 2]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_files = get_input_files(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(scratch.materialize(spark.range(3)))
        )
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert all(path.exists() for path in outer_files)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in outer_files + scoped_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_file_split_into_chunks_is_fully_ingested(spark, warehouse, tmp_path):
    file_name = ".hidden/100% é*" + "تراکنش" * 30 + ".csv"
    data_lines = [f"fail,,nano,Qom,1,{row_id}" for row_id in range(10)]
    blank_lines = ["", " ", "", ""]
    lines = make_export_lines(
        file_name,
        "trx_10k",
        5,
        *blank_lines,
        HEADER,
        *data_lines[:5],
        *blank_lines,
        *data_lines[5:],
    )
    landing_dir = str(tmp_path / "landing")
    csv_exports.create_landing_folder(
        frame(spark, lines, LINES_SCHEMA), landing_dir, SOURCES, lines_per_piece=3
    )
    load_bronze(warehouse, landing_dir)
    bronze_df = stored_bronze(warehouse)["trx_10k"]
    assert values(bronze_df, "id") == list(range(10))
    assert bronze_df.select(
        "_source_file", "ingested_at"
    ).distinct().toArrow().to_pylist() == [
        {"_source_file": file_name, "ingested_at": ingestion_timestamp(5)}
    ]


def test_bronze_load_records_source_path_and_is_idempotent(warehouse, tmp_path):
    landing_dir = write_csv(
        tmp_path / "landing", "monday.csv", 'fail,,"say ""hi"", ok", Qom ,x,7.0'
    )
    for _ in range(2):
        load_bronze(warehouse, landing_dir)
    (row,) = stored_bronze(warehouse)["trx_10k"].collect()
    assert row[:6] == ("fail", None, 'say "hi", ok', " Qom ", None, None)
    assert row._source_file.endswith("/trx_10k/monday.csv") and row.ingested_at
