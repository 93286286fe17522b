"""Tests for CLI commands and the settings file. See ``test_updates`` for resumable loads."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.catalog import JOBS
from tallyhouse.plans.purchases import PURCHASES
from tallyhouse.plans.silver import SILVER
from tallyhouse.plans.star import FACT
from tallyhouse.reports.discounts import STUDY_REPORTS
from tallyhouse.settings import DEFAULTS
from tallyhouse.settings_file import read_settings
from tests.support import HEADER, values, write_csv

SETTINGS = """
amount_ceiling = 100

[calendar]
last_day = 2026-12-31

[synonyms.city]
tehrn = "Tehran"

[sources.kiosks]
like = "trx_small"
time_pattern = "dd/MM/yyyy HH:mm"
exchange_rate = 1.5
"""


def test_list_command_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    descriptions = {parts[0]: parts[-1] for parts in lines}
    assert all(descriptions[job].endswith(".") for job in JOBS)


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"| `{job}` |" not in jobs_doc] == []


def test_job_command_writes_all_rows(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_path = str(tmp_path / "result")
    cli.main(["--output", output_path, "job", str(data_dir), "parse_date_single"])
    staging_df = spark.read.parquet(str(data_dir / "staging_ecom_data.parquet"))
    assert spark.read.parquet(output_path).count() == staging_df.count()


def test_study_command_writes_purchases_and_five_reports(warehouse, data_root, capsys):
    cli.main(
        ["study", str(data_root / "sf0.001/staging_ecom_data.parquet"), warehouse.root]
    )
    assert warehouse.tables() == sorted([PURCHASES, *STUDY_REPORTS])
    assert "Medium discount" in capsys.readouterr().out


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "settings.toml").write_text("amount_cieling = 100")
    with pytest.raises(TypeError, match="amount_cieling"):
        read_settings(tmp_path / "settings.toml", DEFAULTS)


def test_build_recover_and_withdraw_with_configured_source(warehouse, tmp_path):
    landing_dir = write_csv(
        tmp_path / "landing", "old.csv", "fail,02/01/2026 08:00,visa,Qom,10,1"
    )
    kiosk_lines = [
        HEADER,
        "fail,03/01/2026 09:00,visa,TEHRN,5,2",
        "fail,,visa,Qom,70,3",
    ]
    (tmp_path / "landing/kiosks").mkdir()
    (tmp_path / "landing/kiosks/new.csv").write_text("\n".join(kiosk_lines))
    (tmp_path / "settings.toml").write_text(SETTINGS)
    settings_args = ["--settings", str(tmp_path / "settings.toml")]

    cli.main(
        [
            "build",
            landing_dir,
            warehouse.root,
            "first",
            "--stop-after",
            "silver",
            *settings_args,
        ]
    )
    (row,) = warehouse.read(SILVER).collect()
    assert (row.city, row.amount) == ("Tehran", Decimal("7.5"))
    assert row.transaction_date == date(2026, 1, 3)

    cli.main(["recover", warehouse.root, *settings_args])
    assert values(warehouse.read(FACT), "source_id", "date_sk") == [
        (1, 20260102),
        (2, 20260103),
    ]

    cli.main(
        [
            "withdraw",
            warehouse.root,
            "mistake",
            "kiosks",
            row._source_file,
            *settings_args,
        ]
    )
    assert values(warehouse.read("mart_top_cities"), "city_name") == ["Qom"]
