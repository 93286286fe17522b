"""Source definitions and deployment-specific configuration used by all loads."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

DATE_FIRST = "yyyy-MM-dd HH:mm:ss"
CLOCK_FIRST = "HH:mm yyyy-MM-dd"

# Maps known lowercase spellings to their canonical labels, per column.
SYNONYMS = {
    "status": {
        "fail": "Fail",
        "failed": "Fail",
        "succeed": "Success",
        "success": "Success",
    },
    "card_type": {
        "mastcard": "Master Card",
        "master card": "Master Card",
        "master-card": "Master Card",
        "mastercard": "Master Card",
        "visa": "Visa Card",
        "visa card": "Visa Card",
        "vsa": "Visa Card",
    },
    "city": {
        "tehr@n": "Tehran",
        "tehran": "Tehran",
        "tehranan": "Tehran",
        "thr": "Tehran",
        "thran": "Tehran",
    },
}

# Expected city labels. Some exports use 'Nan' for a missing city.
KNOWN_CITIES = (
    "Ahvaz",
    "Isfahan",
    "Karaj",
    "Mashhad",
    "Nan",
    "Qom",
    "Shiraz",
    "Tabriz",
    "Tehran",
)

SUCCESS = "Success"
FAIL = "Fail"

AMOUNT_CEILING = 5_000_000

# A delivery is flagged when its percentage of invalid rows exceeds this threshold.
REJECT_ALERT_PERCENT = 20

# Silver columns every source should populate, and the full set for sources with account data.
COMMON_VALUE_COLUMNS = (
    "id",
    "status",
    "card_type",
    "city",
    "transaction_date",
    "amount",
)
ALL_VALUE_COLUMNS = (
    *COMMON_VALUE_COLUMNS,
    "fees",
    "discount",
    "balance_before",
    "is_weekend",
)


@dataclass(frozen=True)
class Source:
    """A source system that exports card transactions.

    Attributes:
        name: Identifier added to each row. It is part of the row key, so it must never change.
        columns: The CSV columns in file order, with their types.
        time_pattern: The datetime pattern of the ``time`` column.
        fees_column: The name of the fee column, if the source has one.
        adjust: An optional source-specific transform, such as a currency conversion. It runs
            after ``amount`` and ``id`` are cast, and before validation and key generation.
        expected: The silver columns that a load of this source should populate.
    """

    name: str
    columns: Mapping[str, str]
    time_pattern: str
    fees_column: str = "fees"
    adjust: Callable[[DataFrame], DataFrame] | None = None
    expected: Sequence[str] = COMMON_VALUE_COLUMNS

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


_TEXT_COLUMNS = {
    "status": "string",
    "time": "string",
    "card_type": "string",
    "city": "string",
}
ACCOUNT_COLUMNS = {
    "field": "int",
    "discount": "int",
    "balance_before": "int",
    "is_weekend": "string",
}

# Maps alternative header names to declared column names.
HEADER_ALIASES = {"fees": "field"}

TRX_10K = Source(
    "trx_10k", {**_TEXT_COLUMNS, "amount": "float", "id": "bigint"}, DATE_FIRST
)
TRX_99 = Source(
    "trx_99", {**_TEXT_COLUMNS, "amount": "float", "id": "bigint"}, CLOCK_FIRST
)
TRX_EXTRA_10K = Source(
    "trx_extra_10k",
    {"id": "string", **_TEXT_COLUMNS, "amount": "string", **ACCOUNT_COLUMNS},
    DATE_FIRST,
    expected=ALL_VALUE_COLUMNS,
)
TRX_SMALL = Source(
    "trx_small", {**_TEXT_COLUMNS, "amount": "string", "id": "string"}, CLOCK_FIRST
)

SOURCES = (TRX_10K, TRX_99, TRX_EXTRA_10K, TRX_SMALL)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range of the date dimension. Weekdays are numbered from Monday = 0.

    If ``grows`` is set, each load extends the range to adjacent years that have transactions.
    """

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2025, 12, 31)
    weekend: tuple[int, ...] = (5, 6)
    grows: bool = False


@dataclass(frozen=True)
class Settings:
    """A warehouse's sources and data cleaning rules.

    Attributes:
        bind_by_header: Parse each file using its own header and delimiter instead of by position.
        population_check: How to handle a load in which a source never populates an expected
            column: skip the check, publish with a warning, or reject the load.
    """

    sources: tuple[Source, ...] = SOURCES
    synonyms: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: SYNONYMS)
    amount_ceiling: int = AMOUNT_CEILING
    calendar: Calendar = Calendar()
    bind_by_header: bool = False
    population_check: Literal["off", "warn", "refuse"] = "off"

    def __post_init__(self):
        if self.population_check not in ("off", "warn", "refuse"):
            raise ValueError(f"unknown population_check: {self.population_check!r}")

    @property
    def source_names(self) -> list[str]:
        """The names of the sources, in order."""
        return [source.name for source in self.sources]

    def with_source(self, source: Source) -> "Settings":
        """Return a copy with ``source`` added, replacing any source with the same name."""
        sources_by_name = {existing.name: existing for existing in self.sources} | {
            source.name: source
        }
        return replace(self, sources=tuple(sources_by_name.values()))

    def with_synonyms(self, **new_synonyms: Mapping[str, str]) -> "Settings":
        """Return a copy with additional synonyms, for example ``city={"tehrn": "Tehran"}``."""
        merged = {
            name: {**self.synonyms[name], **spellings}
            for name, spellings in new_synonyms.items()
        }
        return replace(self, synonyms={**self.synonyms, **merged})


DEFAULTS = Settings()

# trx_extra_10k names its fee column 'field'. That mapping is not trusted by default.
WITH_FEES = DEFAULTS.with_source(replace(TRX_EXTRA_10K, fees_column="field"))
