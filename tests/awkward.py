"""Generate raw tables dense in edge cases: nulls, duplicates, ties, hot keys, month boundaries and DST transitions.

All values are synthetic, and the strings are deliberately malformed. Values are sampled from short lists so that
collisions are frequent.
"""

from datetime import datetime, timedelta
from random import Random

from tests.tables import format_export_timestamp

_NO_BREAK = chr(0xA0)
_WIDE_SPACE = chr(0x3000)
_BYTE_ORDER_MARK = chr(0xFEFF)

_PARTIES = [
    *["north_re"] * 6,
    *[
        "North Re",
        " NORTH_RE\t",
        "nort_re",
        "north-re",
        f"{_NO_BREAK}lakeland{_WIDE_SPACE}",
        "lakelend",
        "lakeband",
    ],
    *[
        "o'hara=digital",
        "übersee.direkt",
        "re",
        "_a_",
        "x" * 200,
        "x" * 130 + "y" + "x" * 69,
        "",
        " \n",
        None,
    ],
]
_STATUSES = [
    *["processed"] * 5,
    "process",
    " Processed\n",
    "refunded",
    "REFUNDED ",
    "failed",
    "pending",
    "",
    None,
]
_CURRENCIES = [*["EUR"] * 6, " eur", "USD", "", None]
_AMOUNTS = [
    *["10.00"] * 3,
    "-10.00",
    "2.50",
    "7.50",
    "0.01",
    "0.00",
    "9999999999999999.99",
    None,
]
_TIMES = """
    2023-12-31T22:59:59 2023-12-31T23:00 2024-01-01 2024-02-29T23:30 2024-03-31T01:00 2024-03-31T22:00
    2024-12-31T23:59:59.999999 2025-01-01 2025-03-09T10:30 2025-05-31T21:59 2025-06-01 2025-06-15
    2025-06-30T22:30 2025-07-01T23:00 2025-08-31T23:59 2025-11-02T09:00 2036-01-01 1969-12-31T23:30
""".split()
_DELAY_HOURS = [0, 0, 0, 1, 24, 25, 72, 168, 169, 1500, -2]
_MONTHS = ["2024-01", "2024-02", "2024-03", "2025-01", "2025-05", "2025-06", "2025-07"]
_MONTHS += [" 2025-06", "2025-13", "6/25", None]

_USERS = [
    *["fleet"] * 6,
    "ann",
    " ann\t",
    "Ann",
    "bo",
    "cy",
    "di",
    "Mar-57",
    "Mar-57",
    "mar-57",
    "",
    None,
]
_PRODUCTS = [
    *["dog"] * 4,
    " DOG ",
    "cat",
    "car",
    "dental",
    "legal",
    "home_office",
    "e-bike",
    "",
    None,
]
_PREMIUMS = [*["30.00"] * 3, "49.04", "0.19", "1.00", "9999.99", "0.00", "-5.00", None]
_STARTS = [
    *[
        "2023-11-15",
        "2024-01-31",
        "2024-02-29",
        "2024-03-01",
        "2024-03-01T17:05",
        "2024-03-31",
        "2025-02-09",
    ],
    *[
        "2025-02-10",
        "2025-08-20",
        "2025-11-30",
        "2025-12-01",
        "2025-12-15",
        "2025-12-31",
        "2026-01-20",
    ],
]
_LENGTH_DAYS = [-3, 0, 1, 28, 29, 30, 31, 200]
_BAD_TIMES = [
    "",
    "2/30/2025 0:00",
    "1/1/2025 24:00",
    "2025-01-01",
    "1/1/25 0:00",
    "soon",
    None,
]
_CHANGE_TIMES = [
    "2026-01-05T09:00",
    "2026-01-05T09:30",
    "2026-01-05T11:00",
    "2026-02-01",
    "2026-02-02",
    None,
]

_AMOUNT_FIELDS = [
    "12",
    "12.5",
    '" 7.123456789"',
    "-3",
    "0",
    '"1,5"',
    "1.0123456789",
    "1" * 17,
    ".5",
    "#N/A",
    "",
]
_TEXT_FIELDS = [
    "north_re",
    " Lakeland ",
    '"a, b"',
    '"say ""hi"""',
    '"open',
    'str"ay',
    '"a"b',
    '""',
    "007",
    "",
]
_TIME_FIELDS = [
    *["1/2/2025 3:04"] * 6,
    '"01/02/2025 03:04"',
    " 2/29/2024 0:00",
    "2/29/2025 0:00",
    "",
    "",
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice
    feed = [_random_charge(rng) for _ in range(700)]
    contracts = [_random_contract(rng) for _ in range(220)]
    changes = [
        _random_contract(rng, like=choice(contracts[:25])) for _ in range(90)
    ] + [_random_contract(rng) for _ in range(20)]
    rows_by_table = {
        "premium_transactions": feed,
        "customer_contracts": contracts + [contracts[0]] * 30,
        "contract_changes": [
            (change_id, choice(_CHANGE_TIMES), *contract)
            for change_id, contract in enumerate(changes)
        ],
        "accounting_closing": [
            (choice(_PARTIES), choice(_MONTHS), choice(_AMOUNTS)) for _ in range(150)
        ],
        "ledger_lines": [
            _random_ledger_line(rng, line_id, choice(feed)) for line_id in range(200)
        ],
    }
    closing_fields = (_TEXT_FIELDS, [month or "" for month in _MONTHS], _AMOUNT_FIELDS)
    contract_fields = (
        _TIME_FIELDS,
        _TIME_FIELDS,
        _TIME_FIELDS,
        _TEXT_FIELDS,
        _AMOUNT_FIELDS,
        ["Dog", ""],
    )
    contract_header = (
        "acquisition_date,started_at,churned_at,user_id,premium,product_group"
    )
    return {
        **{
            name: rows + rng.sample(rows, len(rows) // 10)
            for name, rows in rows_by_table.items()
        },
        "closing_csv_lines": _random_csv_lines(
            rng, "party,month,premium", closing_fields
        ),
        "contract_csv_lines": _random_csv_lines(rng, contract_header, contract_fields),
    }


def _random_charge(rng: Random) -> tuple:
    choice = rng.choice
    transaction_id = choice(
        [7, 7, 7, None, -1, 2**62, *(rng.randrange(350) for _ in range(9))]
    )
    created_at = datetime.fromisoformat(
        choice(_TIMES[: (transaction_id or 0) % len(_TIMES) + 1][-3:])
    )
    received_at = min(
        max(created_at, datetime(2023, 12, 1)), datetime(2025, 12, 1)
    ) + timedelta(hours=choice(_DELAY_HOURS))
    created_at = choice([*[created_at] * 15, None])
    return (
        transaction_id,
        created_at,
        choice(_PARTIES),
        choice(_AMOUNTS),
        choice(_CURRENCIES),
        choice(_STATUSES),
        received_at,
    )


def _random_ledger_line(rng: Random, line_id: int, charge: tuple) -> tuple:
    choice = rng.choice
    transaction_id, created_at, party, amount, *_ = charge
    booked_at = created_at and created_at + timedelta(hours=choice(_DELAY_HOURS))
    month = choice([*[created_at and f"{created_at:%Y-%m}"] * 4, choice(_MONTHS)])
    return (
        line_id,
        choice([*[transaction_id] * 8, 999]),
        party,
        month,
        choice([amount, amount, "10.00"]),
        booked_at,
        None,
    )


def _random_contract(rng: Random, like: tuple | None = None) -> tuple:
    choice = rng.choice
    start = datetime.fromisoformat(choice(_STARTS))

    def format_with_noise(timestamp: datetime | None) -> str | None:
        text = format_export_timestamp(timestamp)
        return choice(
            [
                *[text] * 12,
                text and f" {text}{_NO_BREAK}",
                timestamp and f"{timestamp:%m/%d/%Y %H:%M}",
                choice(_BAD_TIMES),
            ]
        )

    acquisition_date = format_with_noise(
        start - timedelta(hours=choice([5, 5, 24, -30]))
    )
    churned_at = format_with_noise(
        choice(
            [None, *(start + timedelta(days=choice(_LENGTH_DAYS)) for _ in range(3))]
        )
    )
    _, started_at, _, user_id, _, product = like or (
        None,
        format_with_noise(start),
        None,
        choice(_USERS),
        None,
        choice(_PRODUCTS),
    )
    return (
        acquisition_date,
        started_at,
        churned_at,
        user_id,
        choice(_PREMIUMS),
        product,
    )


def _random_csv_lines(
    rng: Random, header: str, field_choices: tuple[list[str], ...]
) -> list[tuple]:
    choice = rng.choice
    records = [
        ",".join(map(choice, field_choices)) + choice([*[""] * 8, "\r", ","])
        for _ in range(200)
    ]
    lines = [
        f"{_BYTE_ORDER_MARK}{header}\r",
        "",
        " \r",
        "one field",
        header,
        f" {header}",
        *records,
        *records[:10],
    ]
    return [
        (line_number, f"uploads/{line_number // 100}.csv", line)
        for line_number, line in enumerate(lines)
    ]
