"""Build and update a transaction warehouse, query it, or try any job on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS, TOPICS
from tallyhouse.plans.bronze import stored_bronze
from tallyhouse.plans.full_run import (
    LAYERS,
    rebuild_gold,
    run_warehouse,
    get_table_row_counts,
    compute_table_totals,
    update_warehouse,
)
from tallyhouse.plans.promotion import SUGGESTIONS, promote_approved, store_suggestions
from tallyhouse.plans.reprocessing import replay_quarantine
from tallyhouse.plans.synonyms import SYNONYMS
from tallyhouse.plans.withdrawal import withdraw_files, report_withdrawal_outcomes
from tallyhouse.reports.discounts import run_study
from tallyhouse.settings import WITH_FEES
from tallyhouse.settings_file import read_settings
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.loads import start_warehouse
from tallyhouse.streaming.micro_batches import Progress

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild all layers from the CSV files. The same run name resumes a stopped run."""
    warehouse = run_warehouse(
        spark,
        options.landing,
        options.warehouse,
        options.run,
        options.settings,
        options.stop_after,
    )
    return compute_table_totals(warehouse, options.settings)


def update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new CSV files into silver, the star and the marts. A load name is applied once."""
    warehouse = Warehouse(spark, options.warehouse)
    update_warehouse(warehouse, options.landing, options.load, options.settings)
    return get_table_row_counts(warehouse)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry CSV files through all layers as they arrive, skipping those that are loaded."""
    warehouse = Warehouse(spark, options.warehouse)
    progress = Progress(options.checkpoint, options.interval, options.max_bytes)
    start_warehouse(
        warehouse, options.landing, progress, options.settings
    ).awaitTermination()


def suggest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the likely typos among silver's labels, approved by rule or by a person's list."""
    warehouse = Warehouse(spark, options.warehouse)
    trusted, approved = (
        spark.read.csv(path, header=True, escape='"') if path else None
        for path in (options.trusted, options.approved)
    )
    store_suggestions(warehouse, trusted, approved)
    return warehouse.read(SUGGESTIONS).orderBy("attribute", "suggested_label", "label")


def promote(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Make the approved suggestions synonyms, and reload silver, the fact and the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = options.settings
    promote_approved(warehouse, stored_bronze(warehouse, settings.sources), settings)
    return warehouse.read(SYNONYMS)


def recover(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Move quarantined rows whose time can be repaired into silver, the star and the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    replay_quarantine(warehouse, options.settings)
    rebuild_gold(warehouse, options.settings)
    return compute_table_totals(warehouse, options.settings)


def withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take a source's files, named as in _source_file, out of silver, the star and the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    files = [(options.source, file) for file in options.files]
    schema = "source_system string, _source_file string"
    withdraw_files(warehouse, create_small_table(spark, files, schema), options.load)
    rebuild_gold(warehouse, options.settings)
    return report_withdrawal_outcomes(warehouse, options.load)


def study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reload the shop purchases from staged Parquet files and store the discount reports."""
    return run_study(
        Warehouse(spark, options.warehouse), spark.read.parquet(options.staging)
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the tables of a warehouse."""
    Warehouse(spark, options.warehouse).create_views()
    return spark.sql(options.query)


def job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job over a folder of Parquet tables."""
    return JOBS[options.name](spark, options.data_dir)


def describe_jobs() -> str:
    """Every job's name and purpose, by topic."""
    lines = []
    for topic, jobs in TOPICS.items():
        lines.append(topic)
        lines += [
            f"  {each.__name__:32}{inspect.getdoc(each).splitlines()[0]}"
            for each in jobs
        ]
    return "\n".join(lines)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--output", help="a new folder that takes the whole result as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the jobs and their purposes.").set_defaults(
        command=None
    )

    def add(command: Command, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        for argument in arguments:
            added.add_argument(argument)
        return added

    def add_load(command: Command, *arguments: str) -> argparse.ArgumentParser:
        added = add(command, *arguments)
        added.add_argument(
            "--settings",
            type=partial(read_settings, base=WITH_FEES),
            default=WITH_FEES,
            help="a TOML file with further sources, synonyms, another ceiling or calendar",
        )
        return added

    add_load(build, "landing", "warehouse", "run").add_argument(
        "--stop-after", choices=LAYERS, default=LAYERS[-1]
    )
    add_load(update, "landing", "warehouse", "load")
    streaming = add_load(stream, "landing", "warehouse", "checkpoint")
    streaming.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are loaded",
    )
    streaming.add_argument(
        "--max-bytes", type=int, help="of each source's files in one batch"
    )
    suggesting = add(suggest, "warehouse")
    suggesting.add_argument(
        "--trusted", help="a CSV file of attribute and label never to replace"
    )
    suggesting.add_argument(
        "--approved", help="such a file of those to replace, and no others"
    )
    add_load(promote, "warehouse")
    add_load(recover, "warehouse")
    add_load(withdraw, "warehouse", "load", "source").add_argument("files", nargs="+")
    add(study, "staging", "warehouse")
    add(sql, "warehouse", "query")
    add(job, "data_dir").add_argument("name", choices=JOBS, metavar="name")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the session that ``spark-submit`` configured, or in a local one."""
    options = _parser().parse_args(arguments)
    if options.command is None:
        print(describe_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", False).getOrCreate()
    result = options.command(spark, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
