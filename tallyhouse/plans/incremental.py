"""Adding a batch to silver, the star and the marts, at a cost that follows the batch.

Of the stored rows, only the keys on the batch's own days and those without a date are read.

A batch has a load name, and each table takes a named load once. So after a stop at any point,
running the same load again completes it without losing or doubling rows.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ValidationError
from tallyhouse.operators.columns import is_one_of, union_all
from tallyhouse.operators.dedup import find_candidate_matches, require_unique
from tallyhouse.operators.joins import is_small, split_by_membership
from tallyhouse.plans import dimensions
from tallyhouse.plans.bronze import read_landing_as_bronze, restore_landing
from tallyhouse.plans.conform import (
    KEY_COLUMN,
    LABEL_COLUMNS,
    MONTH_COLUMN,
    UNDATED_MONTH,
    as_silver,
    conform,
    month_partition,
    transaction_key,
)
from tallyhouse.plans.dimensions import DIM_DATE, DIM_TIME, DIMENSION_OF
from tallyhouse.plans.marts import (
    DAILY_CITY_CARD,
    DAY,
    add_to_marts,
    load_marts,
    marts_are_current,
)
from tallyhouse.plans.silver import (
    COPIES,
    KEYED_SPLIT_BYTES,
    QUARANTINE,
    SILVER,
    route_and_validate,
    as_copies,
    select_routed_rows,
    by_month,
    is_routed_to,
    create_silver_warehouse,
)
from tallyhouse.plans.star import (
    FACT,
    fact_rows,
    load_star,
    read_dimensions,
    create_warehouse_for_star,
)
from tallyhouse.session import run_concurrently, smaller_splits
from tallyhouse.settings import DEFAULTS, WITH_FEES, Calendar, Settings
from tallyhouse.sources import scratch
from tallyhouse.sources.warehouse import Warehouse

NEW_EXPORTS = "new-exports"

_KEY_TIMESTAMP_PATTERN = r"(\d{4}-\d\d-\d\d)(\|\|\d+){3}\z"

# Up to so many stored keys per added one, shuffling their hashes moves less than sifting them.
_KEY_PREFILTER_RATIO = 4


def _read_candidate_keys(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """The keys in silver that may be among the rows': the date is part of the key.

    Other months aren't listed, and other days are skipped by their row groups' statistics. Labels
    that contain the key's separator can spell a time, so an undated row may share its key with a
    row of the day that it spells.
    """
    spelled = F.regexp_extract(
        F.concat_ws("||", *LABEL_COLUMNS), _KEY_TIMESTAMP_PATTERN, 1
    ).try_cast("date")
    day = F.coalesce("transaction_date", spelled)
    days, months = rows.agg(
        F.collect_set(F.unix_date(day)), F.collect_set(month_partition(day))
    ).first()
    listed = ", ".join(f"date_from_unix_date({number:d})" for number in days) or "NULL"
    silver = warehouse.read(SILVER, partitions={UNDATED_MONTH, *months})
    return silver.filter(
        f"transaction_date IS NULL OR transaction_date IN ({listed})"
    ).select(KEY_COLUMN)


def _append_to_silver(warehouse: Warehouse, new: DataFrame, load: str) -> None:
    with by_month(as_silver(new)) as rows:
        warehouse.append(SILVER, rows, load, partition_by=MONTH_COLUMN)


def merge_accepted(warehouse: Warehouse, routed: DataFrame, load: str) -> None:
    """Insert the routed rows whose key silver lacks, and add the other valid ones to its copies.

    Stored rows never change.
    """
    if warehouse.has_load(SILVER, load):
        return
    new, copies = routed.filter(is_routed_to(SILVER)), select_routed_rows(
        routed, COPIES
    )
    if warehouse.exists(SILVER):
        offered = new.select("*", transaction_key())
        known = find_candidate_matches(
            _read_candidate_keys(warehouse, offered), offered, F.col(KEY_COLUMN)
        )
        known = scratch.materialize(known, compact=True)
        new, resent = split_by_membership(offered, known, KEY_COLUMN, join_once=True)
        copies = copies.unionByName(as_copies(resent))
    with warehouse.together() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(COPIES, copies, load),
            lambda: _append_to_silver(draft, new, load),
        )


def merge_batch(
    warehouse: Warehouse, conformed: DataFrame, load: str, settings: Settings = DEFAULTS
) -> None:
    """Add conformed rows to silver, its copies and its quarantine, all at once."""
    if warehouse.has_load(SILVER, load):
        return
    with scratch.scope(warehouse.spark), warehouse.together() as draft:
        routed = route_and_validate(draft, conformed, settings, load)
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(
                QUARANTINE, select_routed_rows(routed, QUARANTINE), load
            ),
            lambda: merge_accepted(draft, routed, load),
        )


def merge_exports(
    warehouse: Warehouse, landing: str, load: str, settings: Settings = DEFAULTS
) -> None:
    """Merge the CSV files of a landing folder straight into silver, by content key."""
    batch = read_landing_as_bronze(warehouse.spark, landing, settings)
    merge_batch(warehouse, conform(batch, settings), load, settings)


def classify_merge_actions(warehouse: Warehouse, load: str) -> DataFrame:
    """Silver, with what a load meant for each row: 'inserted', 'resent' or 'kept'."""
    copied_keys = scratch.materialize(
        warehouse.read(COPIES, only=load).select(KEY_COLUMN).distinct()
    )
    kept, resent = split_by_membership(
        warehouse.read(SILVER, without=load), copied_keys, KEY_COLUMN
    )
    actions = {
        "kept": kept,
        "resent": resent,
        "inserted": warehouse.read(SILVER, only=load),
    }
    return union_all(
        rows.withColumn("merge_action", F.lit(name)) for name, rows in actions.items()
    )


def append_to_star(
    warehouse: Warehouse, load: str, calendar: Calendar = DEFAULTS.calendar
) -> None:
    """Add the rows that a load inserted into silver to the star: new members first, then facts.

    Raises:
        ValidationFailed: If the fact would differ from silver in size or repeat a key. The star
            is unchanged then.
    """
    if warehouse.has_load(FACT, load):
        return
    inserted = warehouse.read(SILVER, only=load)
    with scratch.scope(warehouse.spark), warehouse.together() as draft:
        if not (draft.exists(DIM_DATE) and draft.exists(DIM_TIME)):
            dimensions.replace_date_and_time_dimensions(draft, calendar)
        dimensions.extend_dimensions(draft, inserted)
        if calendar.grows:
            _extend_stored_calendar(draft, load, calendar)
        rows = fact_rows(inserted, read_dimensions(draft))
        with smaller_splits(warehouse.spark, KEYED_SPLIT_BYTES):
            draft.append(
                FACT,
                rows,
                load,
                partial(_validate_added_keys, draft),
                partition_by=MONTH_COLUMN,
            )
        in_fact = draft.row_count(FACT)
        in_silver = draft.row_count(SILVER)
        if in_fact != in_silver:
            raise ValidationError(
                f"the fact would have {in_fact} rows, and silver {in_silver}"
            )


def _relink_load_name(load: str) -> str:
    return f"{load}-relinked"


def _extend_stored_calendar(
    warehouse: Warehouse, load: str, calendar: Calendar
) -> None:
    """Add the years that now adjoin the stored calendar, and link the earlier facts of those."""
    first, last = warehouse.read(DIM_DATE).agg(F.min(DAY), F.max(DAY)).first()
    stored = replace(calendar, first_day=first, last_day=last)
    months = {int(month) for month in warehouse.partitions(SILVER)} - {UNDATED_MONTH}
    grown = dimensions.extend_calendar_with_years(
        {month // 100 for month in months}, stored
    )
    if grown == stored:
        return
    days = dimensions.build_date_dimension(warehouse.spark, grown)
    warehouse.replace(DIM_DATE, days)
    if warehouse.exists(FACT):
        gained = days.filter(f"{DAY} NOT BETWEEN DATE '{first}' AND DATE '{last}'")
        (gained_months,) = gained.agg(
            F.collect_set(month_partition(F.col(DAY)))
        ).first()
        earlier = warehouse.read(SILVER, without=load, partitions=gained_months)
        rows = fact_rows(earlier, read_dimensions(warehouse))
        warehouse.replace_partitions(FACT, rows, MONTH_COLUMN, _relink_load_name(load))


def _validate_added_keys(warehouse: Warehouse, added: DataFrame) -> None:
    """The stored fact was validated before, so only the added keys can repeat, on their days."""
    keys = added.select(KEY_COLUMN)
    count = added.count()
    if warehouse.exists(FACT):
        days, months = added.agg(
            F.collect_set("date_sk"), F.collect_set(MONTH_COLUMN)
        ).first()
        on_those_days = F.isnull("date_sk") | is_one_of("date_sk", days)
        rivals = (
            warehouse.read(FACT, partitions=months)
            .filter(on_those_days)
            .select(KEY_COLUMN)
        )
        if is_small(keys):
            rivals = rivals.join(F.broadcast(keys), KEY_COLUMN, "left_semi")
        elif rivals.count() > _KEY_PREFILTER_RATIO * count:
            rivals = find_candidate_matches(rivals, keys, F.col(KEY_COLUMN))
        keys = keys.union(rivals)
    require_unique(keys, KEY_COLUMN, FACT, most_rows=(1 + _KEY_PREFILTER_RATIO) * count)


def update_marts(warehouse: Warehouse) -> list[date] | None:
    """Bring the marts up to date with the fact, and return the replaced days of the daily one.

    If they lack just the last appended load, only its rows are read. If they lack more, or don't
    exist, they are rebuilt and None is returned. Marts that are up to date stay as they are.
    """
    version, (*earlier, load) = warehouse.version(FACT), warehouse.loads(FACT)
    if marts_are_current(warehouse, version):
        return []
    before_load = version - (2 if _relink_load_name(load) in earlier else 1)
    if not (load and marts_are_current(warehouse, before_load)):
        load_marts(warehouse)
        return None
    added, relinked = (
        warehouse.read(FACT, only=name) for name in (load, _relink_load_name(load))
    )
    return add_to_marts(warehouse, added, relinked)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest exports into stored silver, and show what that meant for each row."""
    warehouse, landing = run_concurrently(
        spark,
        lambda: create_silver_warehouse(spark, data_dir),
        lambda: restore_landing(spark, data_dir),
    )
    merge_exports(warehouse, landing, NEW_EXPORTS)
    shown = [
        "source_system",
        "id",
        *LABEL_COLUMNS,
        "transaction_date",
        "amount",
        "_source_file",
    ]
    return classify_merge_actions(warehouse, NEW_EXPORTS).select(
        KEY_COLUMN, *shown, "merge_action"
    )


def gold_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the newest exports to an existing star, and return the appended fact rows."""
    warehouse = create_warehouse_for_star(spark, data_dir, earlier_keys=True)
    _, landing = run_concurrently(
        spark, lambda: load_star(warehouse), lambda: restore_landing(spark, data_dir)
    )
    merge_exports(warehouse, landing, NEW_EXPORTS)
    append_to_star(warehouse, NEW_EXPORTS)
    appended = warehouse.read(FACT, only=NEW_EXPORTS)
    return appended.select(KEY_COLUMN, "source_system", *DIMENSION_OF, "amount")


def mart_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily mart up to date with the newest exports, and mark the replaced days."""
    warehouse = create_warehouse_for_star(spark, data_dir, WITH_FEES)
    _, landing = run_concurrently(
        spark, lambda: load_star(warehouse), lambda: restore_landing(spark, data_dir)
    )
    run_concurrently(
        spark,
        lambda: load_marts(warehouse),
        lambda: merge_exports(warehouse, landing, NEW_EXPORTS, WITH_FEES),
    )
    append_to_star(warehouse, NEW_EXPORTS)
    touched = update_marts(warehouse)
    mart = warehouse.read(DAILY_CITY_CARD.name)
    return mart.withColumn("refreshed", is_one_of(DAY, touched))
