"""Generate small edge-case tables with many nulls, ties, duplicates and boundary values.

All names, addresses, malformed lines and responses are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support.tables import address_of

# The night of the DST transition in New York, when clocks skip from 02:00 to 03:00.
START = datetime(2023, 3, 11, 23, 59, 59)
DAY_OFFSETS = [
    0,
    0,
    0,
    0,
    1,
    3,
    4,
    10,
    11,
    27,
    54,
    60,
    87,
    94,
    121,
    154,
    185,
    400,
    -20_000,
]
SECOND_OFFSETS = [
    0,
    0,
    0.000001,
    1,
    60,
    60.000001,
    120,
    600,
    601,
    1800,
    1800.000001,
    3600,
    9000,
]

LONG_NAME = "Long " + "abcdefgh" * 12
MERCHANTS = [
    *["Shop"] * 40,
    *[LONG_NAME] * 12,
    *[
        None,
        "",
        " ",
        "shop",
        "SHOP ",
        " Shop\t #12",
        "Shop #1 #2",
        "Shop #",
        "#5",
        "Sho",
        "Shops",
    ],
    *["Sh😀p", "Café", "Café", 'A "B", C', "Two\nlines", "Back\\slash", "Shop #7 "],
    *[LONG_NAME[1:], LONG_NAME + "!", LONG_NAME[:32] + LONG_NAME[33:], LONG_NAME[:-2]],
]
STATUSES = [
    *["completed"] * 8,
    "pending",
    "pending",
    "declined",
    "refunded",
    "Completed",
    "",
    None,
]
SHIPPING_STATUSES = ["shipped", "shipped", "delivered", "returned", "Shipped", "", None]
CURRENCIES = [*["USD"] * 12, "EUR", "GBP", "BRL", "NEG", "eur", None]

VALID_ADDRESSES = [address_of(bytes([0, 0, n]) * 7) for n in range(1, 40)]
ADDRESSES = [
    *VALID_ADDRESSES,
    *[VALID_ADDRESSES[0]] * 8,
    *[
        VALID_ADDRESSES[1] + " ",
        VALID_ADDRESSES[1] + " \x1c\x85",
        " " + VALID_ADDRESSES[2],
        VALID_ADDRESSES[3][:-1],
        VALID_ADDRESSES[4] + "​",
    ],
    *[
        address_of(b""),
        address_of(b"\xff" * 150),
        "",
        " ",
        "1111",
        "z",
        "0OIl",
        "é",
        None,
        None,
    ],
]

INVALID_DATES = ['"2030-02-30"', '"2030-1-1"', '"2030-01-01 00:00"', "20300101"]

CSV_VALUES = {
    "i": ["1", "2", "-0", "007", '"3"', "", "9223372036854775807", "2147483648"],
    "d": ["8", "0.5", "-2.25", '""', "-0.0"],
    "t": ["2023-03-11 23:59:59", "2023-03-12 02:30:00", '"2024-02-29 00:00:00"', ""],
    "s": [
        "Shop",
        " padded ",
        '"a,b"',
        '"say ""hi"""',
        '""',
        "",
        "é😀",
        "back\\",
        '""""',
    ],
}
MALFORMED_CSV_VALUES = [
    *["+1", " 1", "1.", ".5", "1e3", "NaN", "٣", "9223372036854775808", "1,5", "two"],
    *[
        "2023-02-29 00:00:00",
        "2023-03-11 24:00:00",
        "2023-03-11",
        "2023-03-11T00:00:00",
    ],
    *[
        "2023-03-11 00:00:00.5",
        "0000-01-01 00:00:00",
        '"open',
        'in"side',
        '"a"b',
        ' "a"',
    ],
]
CSV_LAYOUTS = {
    "card.csv": "its",
    "card_instance.csv": "iitttss",
    "card_instance_shipping.csv": "ist",
    "transactions.csv": "iissdst",
    "other.csv": "idt",
    "card.CSV": "its",
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    pages = [
        _page(random, fetch_id) for fetch_id in random.sample(range(-20, 400), 150)
    ]
    updates = [
        dict(
            update_id=n,
            exported_at=_time(random, 0),
            **_random_instance(random, random.randrange(110)),
        )
        for n in random.sample(range(200), 50)
    ]
    return {
        "card": [
            {
                "id": n,
                "creation_date": _time(random),
                "status": random.choice(["ACTIVE", "REQUEST_CANCELED", None]),
            }
            for n in range(-1, 36)
        ],
        "card_instance": [
            _random_instance(random, n) for n in random.sample(range(-5, 100), 90)
        ],
        "card_instance_shipping": _add_duplicates(
            random, [_random_shipment(random) for _ in range(400)]
        ),
        "card_instance_updates": _add_duplicates(random, updates),
        "card_transactions": _add_duplicates(
            random, [_random_transaction(random) for _ in range(1500)]
        ),
        "csv_lines": _random_csv_lines(random),
        "usd_rates": [
            {"symbol": symbol, "dollar": rate}
            for symbol, rate in dict(
                USD=1, EUR=0.5, GBP=0, BRL=None, NEG=-2, JPY=128
            ).items()
        ],
        "rate_responses": [
            _random_rate_response(random, n) for n in random.sample(range(99), 60)
        ],
        "block_pages": pages,
        "page_acks": _add_duplicates(
            random, [_random_ack(random, random.choice(pages)) for _ in range(200)]
        ),
        "feed_responses": [
            _random_feed_response(random, n) for n in random.sample(range(900), 300)
        ],
        "page_amounts": [
            _amounts(random, page) for page in [*pages[10:], _page(random, 999)]
        ],
    }


def _add_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + random.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    )
    random.shuffle(with_duplicates)
    return with_duplicates


def _maybe_null(random: Random, value, null_rate: float = 0.08):
    return None if random.random() < null_rate else value


def _time(random: Random, null_rate: float = 0.1) -> datetime | None:
    timestamp = START + timedelta(
        random.choice(DAY_OFFSETS), random.choice(SECOND_OFFSETS)
    )
    return _maybe_null(random, timestamp, null_rate)


def _random_card_id(random: Random) -> int | None:
    return _maybe_null(
        random, random.choice([1, random.randrange(40), random.randrange(40)])
    )


def _random_instance(random: Random, id: int) -> dict:
    return {
        "id": id,
        "card_id": _random_card_id(random),
        "creation_date": _time(random, 0.2),
        "activation_date": _time(random, 0.2),
        "deactivation_date": _time(random, 0.25),
        "status": random.choice(["active", "damaged", None]),
        "deactivation_reason": random.choice([None, "reported_lost", "", "damaged"]),
    }


def _random_shipment(random: Random) -> dict:
    return {
        "card_instance_id": _maybe_null(random, random.randrange(105)),
        "status": random.choice(SHIPPING_STATUSES),
        "creation_date": _time(random),
    }


def _random_transaction(random: Random) -> dict:
    # Amounts and rates are powers of two, so sums are exact and rounding cannot break ties.
    return {
        "id": random.randrange(-5, 700),
        "card_id": _random_card_id(random),
        "merchant_name": random.choice(MERCHANTS),
        "status": random.choice(STATUSES),
        "transaction_amount": random.choice(
            [*[8.0] * 10, 0.5, 64.0, -4.0, 0.0, -0.0, None]
        ),
        "transaction_currency": random.choice(CURRENCIES),
        "tx_date": _time(random),
    }


def _random_csv_lines(random: Random) -> list[dict]:
    def make_line(layout: str) -> str:
        fields = [random.choice(CSV_VALUES[type_code]) for type_code in layout]
        if random.random() < 0.25:
            fields[random.randrange(len(fields))] = random.choice(MALFORMED_CSV_VALUES)
        return random.choice([",".join(fields)] * 15 + ["", ",".join(fields[1:])])

    rows = []
    for drop_id in range(40):
        for file_name, layout in CSV_LAYOUTS.items():
            header = random.choice([",".join(layout)] * 6 + ["", '"a,b",, c', 'x"y'])
            lines = [header] + [make_line(layout) for _ in range(random.randrange(6))]
            numbered_lines = enumerate(lines, start=random.choice([1] * 9 + [2]))
            rows += [
                {
                    "drop_id": drop_id,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in numbered_lines
            ]
    return rows


def _random_rate_response(random: Random, response_id: int) -> dict:
    values = [
        "1",
        "0.5",
        "2.0",
        "4e0",
        "0",
        "-2",
        "null",
        '"2"',
        "true",
        "[1]",
        '{"a": 1}',
    ]
    symbols = random.choices(
        ["USD", "EUR", "GBP", "eur", "a.b", ""], k=random.randrange(1, 8)
    )
    rates = (
        "{"
        + ", ".join(f'"{symbol}": {random.choice(values)}' for symbol in symbols)
        + "}"
    )
    rate_date = f'"{(START + timedelta(random.choice(DAY_OFFSETS[:-2]))).date()}"'
    body = '{{"rates": {}, "base": {}, "date": {}}}'.format(
        random.choice([rates] * 12 + ["{}", "[]", "null", '"{}"']),
        random.choice(['"USD"'] * 12 + ['"EUR"', '"usd"', "null"]),
        random.choice([rate_date] * 12 + INVALID_DATES),
    )
    return {
        "response_id": response_id,
        "fetched_at": _time(random, 0),
        "body": _maybe_corrupt(random, body),
    }


def _maybe_corrupt(random: Random, body: str) -> str | None:
    malformed_bodies = [None, "", body[:-1], body + "x", body + body, f"[{body}]"]
    malformed_bodies += [body.replace('"', "'"), "null"]
    return random.choice([body] * 40 + [f" \n{body}\t"] + malformed_bodies)


def _random_entries(random: Random) -> list | None:
    def make_address_structs(field: str) -> list | None:
        address_lists = [
            random.choices(ADDRESSES, k=random.randrange(3))
            for _ in range(random.randrange(3))
        ]
        return _maybe_null(
            random,
            [
                _maybe_null(random, {field: _maybe_null(random, addresses)})
                for addresses in address_lists
            ],
        )

    height = random.choice(
        [7, 7, random.randrange(-2, 30), random.randrange(30), 10**12]
    )
    block_time = random.choice(
        [-1, 0, 1_678_588_200, 1_678_588_499, 1_678_591_800, 1_678_591_801]
    )
    entries = [
        {
            "fee": _maybe_null(
                random, random.choice([0, 1, 2, 2, 3, 4, 20, 21, 500, -3])
            ),
            "block_time": _maybe_null(random, block_time),
            "block_height": _maybe_null(
                random, height + (random.random() < 0.03), 0.03
            ),
            "outputs_value": _maybe_null(random, random.choice([0, 100, 4096])),
            "inputs": make_address_structs("prev_addresses"),
            "outputs": make_address_structs("addresses"),
        }
        for _ in range(random.randrange(6))
    ]
    return _maybe_null(
        random, [_maybe_null(random, entry, 0.03) for entry in entries], 0.03
    )


def _page(random: Random, fetch_id: int) -> dict:
    page_number = random.choice([1, 1, 1, 2, 2, 3, 5, 0, -1])
    # Reuse a few seeds for the entries so that some replayed pages are exact duplicates.
    entries_rng = random.choice([random, random, Random(random.randrange(5))])
    return {
        "fetch_id": fetch_id,
        "fetched_at": START + timedelta(minutes=fetch_id),
        "requested_page": random.choice([page_number] * 9 + [4]),
        "page": _maybe_null(random, page_number, 0.04),
        "page_total": random.choice([1, 2, 3, 3, 5, 0, -1, None]),
        "txs": _random_entries(entries_rng),
    }


def _amounts(random: Random, page: dict) -> dict:
    def allocate_total(items: list | None, total: int) -> list | None:
        valid_amounts = [total, *[0] * (len(items) - 1)] if items else []
        invalid_variants = [
            None,
            valid_amounts[1:],
            [*valid_amounts, 1],
            *([value] * len(valid_amounts) for value in (None, -1, 7)),
        ]
        return random.choice([valid_amounts] * 20 + invalid_variants)

    def make_entry_amounts(entry: dict) -> dict:
        value = entry.get("outputs_value") or 0
        fee = entry.get("fee") or 0
        return {
            "input_amounts": allocate_total(entry.get("inputs"), value + fee),
            "output_amounts": allocate_total(entry.get("outputs"), value),
        }

    entries = [
        _maybe_null(random, make_entry_amounts(entry or {}))
        for entry in page["txs"] or []
    ]
    return {"fetch_id": page["fetch_id"], "entries": _maybe_null(random, entries[:4])}


def _random_ack(random: Random, page: dict) -> dict:
    delay = random.choice([-1, 0, 5, 60, 60.000001, 9000])
    return {
        "fetch_id": random.choice([page["fetch_id"]] * 9 + [999]),
        "acked_at": page["fetched_at"] + timedelta(seconds=delay),
        "total_processed": random.choice([len(page["txs"] or [])] * 4 + [1, None]),
    }


def _random_feed_response(random: Random, response_id: int) -> dict:
    page = _page(random, response_id)
    entries = page["txs"]
    if entries and entries[0] and random.random() < 0.15:
        schema_violations = [
            *[
                {"fee": "12"},
                {"fee": 1.5},
                {"fee": True},
                {"fee": 2**63},
                {"block_time": ""},
            ],
            *[{"inputs": {}}, {"inputs": [1]}, {"outputs": [{"addresses": "x"}]}],
            *[
                {"outputs": [{"addresses": [5]}]},
                {"inputs": [{"prev_addresses": [["x"]]}]},
            ],
        ]
        entries[0] = random.choice(
            [
                *[entries[0] | violation for violation in schema_violations],
                [],
                "text",
                7,
            ]
        )
    invalid_page_values = [1.0, "-1", " 1", "one", 2**31, str(2**31), True, [1], ""]
    fields = [
        (
            "page",
            random.choice([page["page"], str(page["page"])] * 30 + invalid_page_values),
        ),
        (
            "page_total",
            random.choice([3, "03", 0, -1] * 20 + [None, *invalid_page_values]),
        ),
        ("list", random.choice([entries] * 40 + [{}, "[]", 3])),
        ("extra", {"list": [1], "page": "x"}),
    ]
    random.shuffle(fields)
    data = random.choice(
        [dict(fields)] * 50 + [None, [dict(fields)], json.dumps(dict(fields))]
    )
    body = json.dumps({"data": data, "err_no": 0}, indent=random.choice([None, 1]))
    return {
        "response_id": response_id,
        "fetched_at": page["fetched_at"],
        "requested_page": page["requested_page"],
        "http_status": random.choice([200] * 20 + [429, 502]),
        "body": _maybe_corrupt(random, body),
    }
