"""Replay historical data to backfill a new stream or test its restart behavior."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_for_each
from tallyhouse.sources import csv_exports, files, scratch
from tallyhouse.streaming.micro_batches import Progress

WAVES = 3

_PRELOADED_WAVE = -1


def _wave_by_time(tables: Sequence[DataFrame], column: str, num_waves: int) -> Column:
    """Bucket rows into ``num_waves`` equal-width intervals over the tables' time range."""
    micros = F.unix_micros(column)
    timestamps_df = union_all(table.select(column) for table in tables)
    min_ts, max_ts = timestamps_df.agg(
        F.zeroifnull(F.min(micros)), F.zeroifnull(F.max(micros))
    ).first()
    return F.expr(
        f"(unix_micros({column}) - {min_ts}L) div {(max_ts - min_ts) // num_waves + 1}L"
    )


class Replay:
    """Stages files in scratch space and moves them to ``inbox/<name>`` in batches (waves).

    A stream creates its tables on its first batch, so an empty input still gets an empty file.
    """

    def __init__(self, spark: SparkSession, waves: int = WAVES):
        self.spark = spark
        self.waves = waves
        self._folder = scratch.new_folder(spark, "replay")
        self._held: dict[str, tuple[str, str]] = {}
        self.inbox = f"{self._folder}/inbox"
        self.progress = Progress(f"{self._folder}/progress")

    def of_tables(
        self, tables: Mapping[str, DataFrame], order: str | None = None
    ) -> dict[str, DataFrame]:
        """Stage the tables for replay and return a streaming DataFrame for each.

        Rows are split into waves by the timestamp column ``order``, with ties in the same wave.
        Without ``order``, arrival order is arbitrary.
        """
        if order:
            wave = _wave_by_time(list(tables.values()), order, self.waves)
        else:
            wave = F.pmod(F.hash("*"), F.lit(self.waves))

        def stage_table(name: str) -> DataFrame:
            staging_dir = f"{self._folder}/held/{name}"
            files.write_parquet(
                tables[name].withColumn("wave", wave),
                staging_dir,
                ["wave"],
                compact=True,
            )
            if not files.exists(self.spark, f"{staging_dir}/wave=*"):
                files.write_parquet(tables[name].limit(0), f"{staging_dir}/wave=0")
            self._expect(name, staging_dir)
            return self._stream(name, tables[name].schema)

        return dict(zip(tables, run_for_each(self.spark, stage_table, tables)))

    def of_exports(
        self,
        lines_df: DataFrame,
        source_names: Sequence[str],
        since: datetime | None = None,
    ) -> str:
        """Stage archived CSV files for replay in delivery order and return the landing directory.

        Each file is delivered whole at its earliest line's timestamp. Files delivered before
        ``since`` are preloaded.
        """
        source_lines_df = lines_df.filter(F.col("source_system").isin(*source_names))
        source_lines_df = source_lines_df.withColumn(
            "file", F.concat_ws("/", "source_system", "file_name")
        )
        arrivals_df = scratch.materialize(
            source_lines_df.groupBy("file").agg(
                F.min("delivered_at").alias("delivered_at")
            )
        )
        lines_df = lookup_join(
            source_lines_df.drop("delivered_at"), arrivals_df, "file"
        )
        should_replay = F.col("delivered_at") >= since if since else F.lit(True)
        wave = _wave_by_time(
            [arrivals_df.filter(should_replay)], "delivered_at", self.waves
        )
        staging_dir = f"{self._folder}/held/exports"
        wave = F.when(should_replay, wave).otherwise(_PRELOADED_WAVE)
        csv_exports.write_csv_chunks(
            lines_df.withColumn("wave", wave), staging_dir, group_by=["wave"]
        )
        csv_exports.write_deliveries(lines_df, self.inbox)
        for name in source_names:
            self._expect(name, staging_dir, f"source_system={name}")
            if not files.exists(
                self.spark, f"{staging_dir}/wave=*/source_system={name}"
            ):
                files.write_text(self.spark, f"{self.inbox}/{name}/empty.csv", "\n")
        self._deliver(_PRELOADED_WAVE)
        return self.inbox

    def play(self, start_query: Callable[[Progress], StreamingQuery]) -> None:
        """Deliver each wave and process it by restarting the query from its checkpoint."""
        for wave in range(self.waves):
            self._deliver(wave)
            start_query(self.progress).awaitTermination()

    def _deliver(self, wave: int) -> None:
        for name, (staging_dir, subdir) in self._held.items():
            for path in files.find(self.spark, f"{staging_dir}/wave={wave}/{subdir}"):
                files.move(self.spark, path, f"{self.inbox}/{name}/{wave}")

    def _expect(self, name: str, staging_dir: str, subdir: str = "") -> None:
        self._held[name] = staging_dir, subdir
        files.make_folder(self.spark, f"{self.inbox}/{name}")

    def _stream(self, name: str, schema: StructType) -> DataFrame:
        reader = (
            files.stream_reader(self.spark)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return reader.parquet(f"{self.inbox}/{name}")
