"""Edge-case rows for every rule. All data, including the corrupted text, is synthetic."""

from datetime import UTC, datetime
from decimal import Decimal

from tests.support import (
    HEADER,
    make_export_lines,
    ingestion_timestamp,
    make_transaction,
)

_TIMES = [
    None,
    "",
    " ",
    "2024-02-29 23:59:59",
    "2025-02-29 10:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-03-09 24:00:00",
    "2024-03-09 05:04:60",
    "2024-3-09 05:04:00",
    "2024-03-09T05:04:00",
    " 2024-03-09 05:04:00 ",
    "2024-03-09 05:04:00\n",
    "2023-12-31 23:59:00",
    "2026-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
    "05:04 2024-03-09",
    "5:04 2024-03-09",
]
_TEXT_AMOUNTS = [
    *[
        None,
        "",
        " ",
        "nan",
        "inf",
        "-Infinity",
        "1,000",
        "0x10",
        "1.5f",
        "twelve",
        "--1",
    ],
    *[
        "0",
        "-0.004",
        "-0.005",
        " 12.505\t",
        "+.5",
        "7.",
        "1e3",
        "1E-2",
        "1e400",
        "1e-400",
    ],
    *[
        "5000000",
        "5000000.004",
        "5000000.005",
        "-5000000.01",
        "9999999999999999.99",
        "1" * 17,
    ],
]
_FLOAT_AMOUNTS = [
    None,
    float("nan"),
    float("inf"),
    1e20,
    0.125,
    -0.125,
    1234567.9,
    5e6,
    -5e6 - 1,
]
_TEXT_IDS = [None, "", "007", " +7\t", "-7", "7.0", "seven", str(2**63 - 1), str(2**63)]
_LABELS = [
    *[
        None,
        "",
        "   ",
        "nan",
        "0",
        " FAILED ",
        "Master-Card",
        "\tvsa",
        "tehr@n",
        "TEHRN",
    ],
    *["new  TOWN", "aB-cD", "éCOLE", "école", "تهران", "МОСКВА", "Qom ", "o'hara 2nd"],
    *["note " * 300, "note " * 299 + "nite ", "Qo", "Qm", "Q"],
]

# Distinct rows with colliding keys, and duplicates that arrive late or differ in non-key columns.
_KEY_COLLISION_ROWS = [
    make_transaction(id="1", card_type="nan", city=None),
    make_transaction(id="1", card_type=None, city="nan"),
    make_transaction(
        id="2", card_type="tehran", city=None, ingested_at=ingestion_timestamp(2)
    ),
    make_transaction(
        id="2", card_type=None, city="tehran", ingested_at=ingestion_timestamp(3)
    ),
    make_transaction(id="3", status="1||2", card_type=None),
    make_transaction(id="3", status="1", card_type="2"),
    make_transaction(
        id="4",
        city="Qom||2024-03-09||5||4||0",
        time=None,
        ingested_at=ingestion_timestamp(30),
    ),
    make_transaction(id="4", ingested_at=datetime(2024, 3, 10, tzinfo=UTC)),
    make_transaction(id="5", field=9, discount=1, is_weekend="yes"),
    make_transaction(id="5", field=8, discount=2, is_weekend=" F "),
    make_transaction(
        id="5", field=1, ingested_at=ingestion_timestamp(9), _source_file="later.csv"
    ),
    make_transaction(id="6", is_weekend="junk", _source_file="b.csv"),
    make_transaction(id="6", is_weekend="1", _source_file="c.csv"),
    *[make_transaction(id="8", amount="-1")] * 50,
]

_TEXT_ROWS = [
    *[make_transaction(time=time) for time in _TIMES],
    *[make_transaction(amount=amount) for amount in _TEXT_AMOUNTS],
    *[make_transaction(id=account_id) for account_id in _TEXT_IDS],
    *[make_transaction(status=label, card_type=label, city=label) for label in _LABELS],
    make_transaction(
        id=None, status=None, time=None, card_type=None, city=None, amount=None
    ),
    *_KEY_COLLISION_ROWS,
]
_NUMERIC_ROWS = [
    *[make_transaction(id=7, amount=12.5, time=time) for time in _TIMES],
    *[make_transaction(id=7, amount=amount) for amount in _FLOAT_AMOUNTS],
    *[
        make_transaction(id=-(2**63), amount=-3.0, card_type=label, city=label)
        for label in _LABELS
    ],
    make_transaction(id=None, amount=1.0),
]


def _to_clock_first_format(rows: list[dict]) -> list[dict]:
    default_time = make_transaction()["time"]
    return [
        row | {"time": "05:04 2024-03-09"} if row["time"] == default_time else row
        for row in rows
    ]


_LINE = "success,2024-03-09 05:04:00,nano,Qom,12.5,7"
_EXPORT_LINES = [
    *make_export_lines("blank.csv", "trx_10k", 1, "", "  "),
    *make_export_lines("header only.csv", "trx_99", 1, HEADER.upper()),
    *make_export_lines("stranger.csv", "trx_other", 1, HEADER, _LINE),
    *make_export_lines(
        "_100% é*=?.csv", "trx_small", 2, "", "status, Time ,id,id", "fail,,,,1e2, 007"
    ),
    *make_export_lines(
        "damaged.csv",
        "trx_10k",
        3,
        *["", HEADER, _LINE, _LINE, " ", HEADER, "fail", ",,,,,", f"{_LINE},surplus"],
        _LINE.replace(",", ";"),
        'fail,2025-12-31 23:59:59,vsa,"Qom, North",-3,7',
        "fail,2026-01-01 00:00:00, vsa ,back\\slash,3,7.0",
        "fail,,vsa,#Brand New,NaN,7",
        "fail,,vsa,Brand New,nan,7",
        "fail,,vsa,Brand New,4,7",
    ),
]


def _make_purchase(**overrides) -> dict:
    return {
        "user_id": "u",
        "product_id": "p",
        "category": "Odd",
        "price": Decimal("10.05"),
        "discount_in_percent": 10,
        "final_price": Decimal("9.05"),
        "payment_method": "UPI",
        "purchase_date": "03-04-2024",
    } | overrides


_EDGE_CASE_DATES = [
    *[
        None,
        "",
        "n/a",
        "31-04-2024",
        "29-02-2025",
        "03-04-2024\n",
        " 2024-04-03",
        "٠٣-٠٤-٢٠٢٤",
    ],
    *["2024-02-29", "01-01-0001", "04-04-2025"],
]
_EDGE_CASE_PURCHASES = [
    *[_make_purchase(purchase_date=text) for text in _EDGE_CASE_DATES],
    *[
        _make_purchase(discount_in_percent=discount)
        for discount in (None, -5, 0, 11, 25, 26, 100, 101, 2**31 - 1)
    ],
    *[
        _make_purchase(final_price=Decimal(price))
        for price in ("9.03", "9.04", "9.06", "-9.05")
    ],
    _make_purchase(category="Only discounted"),
    _make_purchase(category="Free", discount_in_percent=0, final_price=Decimal(0)),
    _make_purchase(category="Free"),
    _make_purchase(category="Unpriced", price=None, final_price=None),
    {},
    {},
]

EDGE_CASE_ROWS = {
    "trx_10k": _NUMERIC_ROWS,
    "trx_99": _to_clock_first_format(_NUMERIC_ROWS),
    "trx_extra_10k": _TEXT_ROWS,
    "trx_small": _to_clock_first_format(_TEXT_ROWS),
    "export_lines": _EXPORT_LINES,
    "staging_ecom_data": _EDGE_CASE_PURCHASES,
}
