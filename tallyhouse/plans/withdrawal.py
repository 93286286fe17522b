"""Roll back a bad delivery from silver using file lineage, without reloading bronze.

If another file also delivered a transaction, it is retained by promoting the duplicate that a
load without the withdrawn files would have chosen. Every withdrawn row is recorded in the
``withdrawn`` audit log. Bronze keeps the rows, so a full run reloads them unless the file has been
removed from the landing folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.columns import union_all
from tallyhouse.operators.dedup import IS_FIRST, mark_first_per_key
from tallyhouse.operators.joins import lookup_join, split_by_membership
from tallyhouse.plans.conform import KEY_COLUMN, MONTH_COLUMN, dedup_order
from tallyhouse.plans.silver import (
    COPIES,
    KEYED_SPLIT_BYTES,
    QUARANTINE,
    SILVER,
    by_month,
    create_silver_warehouse,
    with_ingestion_time,
)
from tallyhouse.settings import REJECT_ALERT_PERCENT
from tallyhouse.sources import scratch
from tallyhouse.sources.warehouse import Warehouse

WITHDRAWN = "withdrawn"

_FILE_COLUMNS = ["source_system", "_source_file"]
_TABLES = (SILVER, COPIES, QUARANTINE)


def find_suspect_files(
    warehouse: Warehouse, threshold_percent: int = REJECT_ALERT_PERCENT
) -> DataFrame:
    """Return files whose reject rate exceeds the threshold, making their valid rows suspect too."""
    df = union_all(
        warehouse.read(table).select(
            *_FILE_COLUMNS, F.lit(table == QUARANTINE).alias("is_invalid")
        )
        for table in _TABLES
    )
    is_suspect = F.count_if("is_invalid") * 100 > F.count("*") * threshold_percent
    return (
        df.groupBy(_FILE_COLUMNS)
        .agg(is_suspect.alias("doubtful"))
        .filter("doubtful")
        .select(_FILE_COLUMNS)
    )


def withdraw_files(warehouse: Warehouse, files_df: DataFrame, load_name: str) -> None:
    """Remove the given files' rows from the silver, copies and quarantine tables.

    ``files_df`` must have ``source_system`` and ``_source_file``. The update is atomic and
    idempotent per ``load_name``. The star schema must be reloaded afterwards.
    """
    if warehouse.has_load(COPIES, load_name):
        return
    with scratch.scope(warehouse.spark), warehouse.together() as draft:
        file_keys_df = files_df.select(
            _file_key(), F.lit(True).alias("is_listed")
        ).distinct()
        file_keys_df = scratch.materialize(file_keys_df)
        withdrawn_dfs, retained_dfs = [], {}
        for table in _TABLES:
            df = warehouse.read(table)
            flagged_df = lookup_join(df.select("*", _file_key()), file_keys_df, "file")
            audit_cols = [
                F.lit(table).alias("taken_from"),
                KEY_COLUMN,
                *_FILE_COLUMNS,
                "amount",
            ]
            withdrawn_dfs.append(flagged_df.filter("is_listed").select(audit_cols))
            retained_dfs[table] = flagged_df.filter("is_listed IS NULL").select(
                df.columns
            )
        draft.append(WITHDRAWN, union_all(withdrawn_dfs), load_name)
        draft.replace(QUARANTINE, retained_dfs[QUARANTINE])
        promoted_df, remaining_df = _split_replacement_copies(
            retained_dfs[COPIES], _read_withdrawn_silver_rows(draft, load_name)
        )
        silver_df = retained_dfs[SILVER].unionByName(
            with_ingestion_time(promoted_df).select(retained_dfs[SILVER].columns)
        )
        with by_month(silver_df, KEYED_SPLIT_BYTES) as df:
            draft.replace(SILVER, df, partition_by=MONTH_COLUMN, load=load_name)
        draft.replace(COPIES, remaining_df, load=load_name)


def _file_key() -> Column:
    return F.concat_ws("/", *_FILE_COLUMNS).alias("file")


def _read_withdrawn_silver_rows(warehouse: Warehouse, load_name: str) -> DataFrame:
    return warehouse.read(WITHDRAWN, only=load_name).filter(
        F.col("taken_from") == SILVER
    )


def _split_replacement_copies(
    copies_df: DataFrame, withdrawn_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split duplicates into the top-ranked row for each withdrawn key and all remaining rows."""
    ranked_df = mark_first_per_key(copies_df, F.col(KEY_COLUMN), dedup_order())
    ranked_df = lookup_join(
        ranked_df, withdrawn_df.select(KEY_COLUMN, "taken_from"), KEY_COLUMN
    )
    is_promoted = F.col(IS_FIRST) & F.isnotnull("taken_from")
    promoted_df = ranked_df.filter(is_promoted)
    remaining_df = ranked_df.filter(~is_promoted)
    return promoted_df.select(copies_df.columns), remaining_df.select(copies_df.columns)


def report_withdrawal_outcomes(warehouse: Warehouse, load_name: str) -> DataFrame:
    """Return each silver row withdrawn by a load, with its replacement's source file, if any."""
    withdrawn_df = _read_withdrawn_silver_rows(warehouse, load_name).select(
        KEY_COLUMN,
        "source_system",
        "amount",
        F.col("_source_file").alias("withdrawn_file"),
    )
    current_df = warehouse.read(SILVER).select(
        KEY_COLUMN, F.col("_source_file").alias("replacement_file")
    )
    _, replacements_df = split_by_membership(current_df, withdrawn_df, KEY_COLUMN)
    return withdrawn_df.join(replacements_df, KEY_COLUMN, "left")


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw files with more than 20% invalid rows, and list the affected transactions."""
    warehouse = create_silver_warehouse(spark, data_dir)
    withdraw_files(warehouse, find_suspect_files(warehouse), "doubtful")
    return report_withdrawal_outcomes(warehouse, "doubtful")
