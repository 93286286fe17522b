"""Column completeness per source, as a report and as a data quality check on loads.

Row-level validation can't detect a column lost to a name mismatch: it is simply null in every row.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import EmptyColumnsError
from tallyhouse.functions.measures import share
from tallyhouse.functions.text import is_non_empty
from tallyhouse.plans.conform import LABEL_COLUMNS
from tallyhouse.settings import ALL_VALUE_COLUMNS, SOURCES, Settings, Source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POPULATION = "population_rates"


def compute_population_rates(
    silver: DataFrame, sources: Sequence[Source] = SOURCES
) -> DataFrame:
    """Compute population rates per source and column, flagging expected columns with no values."""
    populated_counts = [
        F.count_if(
            is_non_empty(F.col(name)) if name in LABEL_COLUMNS else F.isnotnull(name)
        ).alias(name)
        for name in ALL_VALUE_COLUMNS
    ]
    populated_rows = F.col("populated_rows")
    is_expected = F.concat_ws("/", "source_system", "column_name").isin(
        [f"{source.name}/{name}" for source in sources for name in source.expected]
    )
    return (
        silver.groupBy("source_system")
        .agg(F.count("*").alias("row_count"), *populated_counts)
        .unpivot(["source_system", "row_count"], None, "column_name", "populated_rows")
        .select(
            "source_system",
            "column_name",
            "row_count",
            populated_rows,
            share(populated_rows, F.col("row_count")).alias("populated_pct"),
            is_expected.alias("expected"),
            (is_expected & (populated_rows == 0)).alias("alarm"),
        )
    )


def check_population(
    warehouse: Warehouse, incoming: DataFrame, settings: Settings, load: str
) -> None:
    """If enabled, check the incoming silver rows' population rates and record them by load name.

    Every attempt is appended to ``population_rates``, even if the load is rejected.

    Raises:
        EmptyColumnsError: If an expected column is empty and ``population_check`` is 'refuse'.
    """
    if settings.population_check == "off":
        return
    audit_columns = {"load": F.lit(load), "checked_at": F.current_timestamp()}
    rates = materialize(
        compute_population_rates(incoming, settings.sources).withColumns(audit_columns)
    )
    warehouse.published().append(POPULATION, rates)
    if (
        empty_columns := rates.filter("alarm")
        .select("source_system", "column_name")
        .collect()
    ):
        error = EmptyColumnsError(sorted(map(tuple, empty_columns)))
        if settings.population_check == "refuse":
            raise error
        log.warning("%s", error)
