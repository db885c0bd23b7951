"""Small raw tables with data quality edge cases and key skew (a third of the rows on hot keys).

All data is synthetic, including the deliberately malformed timestamps, IP addresses and CSV lines.
"""

import math
import random
from datetime import datetime, timedelta
from ipaddress import IPv4Address
from pathlib import Path

from fraudprep import schemas
from tests.support.tables import write_table

# Two hours before daylight saving time starts in New York (02:00 jumps to 03:00).
START_TIME = datetime(2024, 3, 10)
FIRST_ADDRESS = int(IPv4Address("200.0.250.0"))
ADDRESS_COUNT = 4000
CHAIN_LENGTH = 14

EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-03-10",
    "10/03/2024 02:30",
    "2024-03-10 02:30:00Z",
    "2024-03-10 02:30:00.1234567",
    "2024-03-10 02:30:00\n",
    "\t2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    " 2024-03-10 02:30:00.000001 ",
    "2024-11-03 01:30:00.5",
    "1969-12-31 23:59:59.999999",
    "1582-10-10 12:00:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_STRINGS += ["é", "é", "～", "\U0001f600", " padded ", "x" * 2000]
EDGE_CASE_VALUES = {
    "user_id": [None, -1, 0, 2**63 - 1, -(2**63)],
    "signup_time": EDGE_CASE_TIMES,
    "purchase_time": EDGE_CASE_TIMES,
    "purchase_value": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -250.0, 1e7],
    "device_id": EDGE_CASE_STRINGS,
    "source": EDGE_CASE_STRINGS,
    "browser": [None, "", "chrome"],
    "sex": [None, "", "m"],
    "age": [None, -3, 999],
    "class": [None, math.nan, math.inf, -1.0, -0.5, 0.9, 1.9, 2.0],
    "ip_address": [
        None,
        "",
        "200.0.250",
        "200.0.250.1.1",
        "200.0.250.256",
        "200.0.250.+1",
        "200.0.250.0001",
        "200.0.250.1\n",
        "200.0.250.١",
        "200.0.250.1:80",
        "3355507201",
        "::1",
        " 200.000.250.001 ",
        "0.0.0.0",
        "255.255.255.255",
    ],
}

EXPORT_FILES = {
    "purchases/plain.csv": [
        ",".join(schemas.RAW_PURCHASES),
        "1,2,2024-01-01 00:00:00,2024-01-02 00:00:00,3.5,D,SEO,Opera,F,30,1.2.3.4,0",
        "1,2,2024-01-01 00:00:00,2024-01-02 00:00:00,3.5,D,SEO,Opera,F,30,1.2.3.4,0",
        "",
        '+2,NA,"NULL",,1e3,"a,""b""",say "hi", padded ,back\\slash,-0,x,1.',
        "3,4",
        '4,5,"cut inside',
        "5,6,7,8,9,10,11,12,13,14,15,16,17",
        "six,7",
        "7,1.0",
        "8,9,,,Infinity",
        "9,99999999999999999999",
    ],
    "purchases/reordered.csv": [
        '"Class",note,TXN_ID,txn_id',
        '1,"long, long",10,11',
        ",,,",
    ],
    "purchases/broken_header.csv": ['txn_id,"user_id', "1,2"],
    "purchases/empty_header.csv": ["", "1,2"],
    "cards/narrow.csv": [
        "Class,V1,amount",
        "0,0.1234567890123456789,.5",
        "1,1d,2",
        "1, 2,3",
        "7",
    ],
    "cards/header_only.csv": ["txn_id,v1"],
    "ranges/names.csv": [
        "country,lower_bound_ip_address",
        '"Korea, Republic of",1.0.0.0',
        "Côte d'Ivoire ,junk",
        '"",None',
    ],
}


def write_edge_case_tables(data_dir: Path) -> Path:
    rng = random.Random(7)
    purchases = _generate_purchases(rng)
    lines = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, file_lines in EXPORT_FILES.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    for name, rows, column_types in [
        ("shop_purchases", _add_duplicates(rng, purchases), schemas.RAW_PURCHASES),
        (
            "card_payments",
            _add_duplicates(rng, _generate_card_transactions(rng)),
            schemas.RAW_CARDS,
        ),
        (
            "ip_ranges",
            _add_duplicates(rng, _generate_ip_ranges(rng)),
            schemas.RAW_RANGES,
        ),
        ("ip_ranges_next", _generate_ip_ranges(rng), schemas.RAW_RANGES),
        (
            "purchase_feed",
            _add_duplicates(rng, _generate_messages(rng, purchases)),
            schemas.RAW_FEED,
        ),
        ("export_lines", rng.sample(lines, len(lines)), schemas.TEXT_LINES),
    ]:
        write_table(data_dir / f"{name}.parquet", rows, column_types)
    return data_dir


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with duplicates. The first row is about a third of the result."""
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _format_address(offset: int) -> str:
    return str(IPv4Address(FIRST_ADDRESS + offset))


def _generate_purchase(rng: random.Random, txn_id: int) -> dict:
    def sample_skewed_key(cardinality: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randrange(cardinality)

    is_fraud = rng.random() < 0.2
    purchase_time = START_TIME + timedelta(minutes=10 * rng.randrange(500))
    account_age = timedelta(
        seconds=rng.choice([-5, 1, 60] if is_fraud else [3600, 86400, 4_000_000])
    )
    return {
        "txn_id": txn_id,
        "user_id": sample_skewed_key(250),
        "signup_time": str(purchase_time - account_age),
        "purchase_time": str(purchase_time),
        "purchase_value": float(
            rng.randrange(40, 90) if is_fraud else rng.randrange(10, 60)
        ),
        "device_id": f"D{sample_skewed_key(400)}",
        "source": rng.choice(["Ads", "Direct", "SEO"]),
        "browser": rng.choice(["Chrome", "Opera"]),
        "sex": rng.choice("FM"),
        "age": rng.randrange(18, 70),
        "ip_address": _format_address(sample_skewed_key(ADDRESS_COUNT)),
        "class": float(is_fraud),
    }


def _generate_purchases(rng: random.Random) -> list[dict]:
    overrides = [{"ip_address": _format_address(1)}] + [{}] * 400
    overrides += [
        {name: value} for name, values in EDGE_CASE_VALUES.items() for value in values
    ]
    overrides += [{"user_id": None, "device_id": None}] * 20
    # A chain of accounts, each sharing a device with the next, with fraud at one end only.
    overrides += [
        {
            "user_id": 1000 + position,
            "device_id": f"chain {position + offset}",
            "ip_address": f"9.9.9.{position}",
            "class": float(position == 0),
        }
        for position in range(CHAIN_LENGTH)
        for offset in (0, 1)
    ]
    rows = [
        _generate_purchase(rng, 3 * i - 50) | override
        for i, override in enumerate(overrides)
    ]
    replayed_purchase = rows[0] | {"user_id": 2, "class": 1.0}
    return rows + [replayed_purchase | {"txn_id": 2**62 + i} for i in range(30)]


def _generate_card_transactions(rng: random.Random) -> list[dict]:
    rows = []
    for txn_id in range(-20, 280):
        is_fraud = txn_id % 5 == 0
        mean = rng.choice([1, 3, 6]) if is_fraud else 0
        features = {name: rng.gauss(mean) for name in schemas.CARD_FEATURES}
        explicit_values = {
            "v27": 0.1,
            "v28": 1e6 + rng.randrange(2),
            "class": float(is_fraud),
        }
        rows.append({"txn_id": txn_id} | features | explicit_values)
    overrides = [{"class": label} for label in EDGE_CASE_VALUES["class"]]
    overrides += [{"v1": value} for value in EDGE_CASE_VALUES["purchase_value"]] + [
        {}
    ] * 25
    return rows + [
        rows[0] | {"txn_id": 900 + i} | override for i, override in enumerate(overrides)
    ]


def _generate_ip_ranges(rng: random.Random) -> list[dict]:
    countries = [
        None,
        "",
        "Chad",
        "chad",
        "Chad ",
        "Korea, Republic of",
        "Réunion",
        "Peru",
    ]
    bounds = [
        (_format_address(0), _format_address(1800)),
        (_format_address(1), _format_address(1)),
    ]
    for _ in range(60):
        start = 50 * rng.randrange(ADDRESS_COUNT // 50)
        bounds.append(
            (
                _format_address(start),
                _format_address(start + rng.choice([0, 49, 50, 199])),
            )
        )
    bounds += [
        ("0.0.0.0", "0.0.0.0"),
        (" 009.000.000.000", "9.127.255.255 "),
        ("255.255.0.0", "255.255.255.255"),
        (_format_address(9), _format_address(3)),
        ("200.0.250", _format_address(3)),
        (None, _format_address(3)),
        (_format_address(3), ""),
    ]
    return [
        dict(zip(schemas.RAW_RANGES, (*pair, rng.choice(countries)))) for pair in bounds
    ]


def _generate_messages(rng: random.Random, purchases: list[dict]) -> list[dict]:
    versions = [
        _generate_purchase(rng, 3 * rng.randrange(120) - 49) for _ in range(150)
    ]
    for name, values in EDGE_CASE_VALUES.items():
        versions += [rng.choice(versions) | {name: value} for value in values[:4]]
        versions += [rng.choice(purchases) | {name: value} for value in values[:4]]
    versions += [
        _generate_purchase(rng, row["txn_id"]) for row in rng.sample(purchases, 40)
    ]
    versions += [
        _generate_purchase(rng, 7000 + i) | {"source": "Brand new"} for i in range(3)
    ]
    return [
        {
            "message_id": message_id,
            "received_at": START_TIME + timedelta(minutes=150 * (i % 40)),
        }
        | versions[i]
        for i, message_id in enumerate(rng.sample(range(10_000), len(versions)))
    ]
