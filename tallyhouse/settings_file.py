"""Load settings from a TOML file, so sources and synonyms can be added without code changes.

The file contains only overrides to the base settings::

    amount_ceiling = 50_000_000
    bind_by_header = true
    population_check = "refuse"

    [calendar]
    grows = true

    [synonyms.city]
    tehrn = "Tehran"

    [sources.kiosks]
    like = "trx_small"
    time_pattern = "dd/MM/yyyy HH:mm"
    exchange_rate = 20_000

A new source either inherits from an existing one via ``like`` or defines its own ``columns`` and
``time_pattern``.
"""

import tomllib
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from tallyhouse.plans.conform import convert_currency
from tallyhouse.settings import Settings, Source


def read_settings(path: str, base: Settings) -> Settings:
    """Return ``base`` with the file's overrides applied. Unknown keys raise an error."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    settings = base.with_synonyms(**config.pop("synonyms", {}))
    for name, overrides in config.pop("sources", {}).items():
        settings = settings.with_source(_build_source(settings, name, **overrides))
    calendar = replace(settings.calendar, **config.pop("calendar", {}))
    return replace(settings, calendar=calendar, **config)


def _build_source(
    settings: Settings,
    name: str,
    like: str | None = None,
    exchange_rate: int | Decimal | None = None,
    **overrides,
) -> Source:
    if exchange_rate is not None:
        overrides["adjust"] = convert_currency(exchange_rate)
    sources_by_name = {source.name: source for source in settings.sources}
    if like or name in sources_by_name:
        return replace(sources_by_name[like or name], name=name, **overrides)
    return Source(name, **overrides)
