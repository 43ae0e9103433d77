"""Small edge-case input tables with ties, duplicates, nulls, boundary values and one hot key per entity type.

All names, phone numbers and malformed values are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

BIKES = ["b0"] * 7 + [
    "b1",
    "b2",
    "b3",
    "b4",
    "b5",
    "b6",
    "B1",
    "b1 ",
    "ghost",
    "",
    None,
    "b" * 256,
]
RIDERS = ["u0"] * 8 + [
    "u1",
    "u2",
    "u3",
    "u4",
    "u5",
    "u6",
    "U1",
    "ú1 ",
    "stranger",
    "",
    None,
]
PLACES = (
    ["Gate"] * 8
    + ["Mill"] * 3
    + ["gate ", "GÁTE", "Gáte", " Gate", "站", "😀", "ﬁ", "", " ", None, "p" * 256]
)
NAMES = [
    "Ann",
    " O'Neil ",
    "o'neil",
    'say "hi"',
    "a\\b",
    "😀" * 255,
    "n" * 256,
    "\tTab ",
    "",
    None,
]
PHONES = [
    "555-0101",
    "(555) 0101",
    "555-0102",
    "0555-0102",
    "555-0103",
    "000",
    "none",
    "５５５",
    "",
    None,
]
DORMITORIES = ["D1", "d1", "D3", ""]
AMOUNTS = [
    "100",
    "2",
    "3",
    "0",
    "40",
    "-0.004",
    " +7.005 ",
    "-1.995",
    "999999999999999.99",
    "12,50",
    "1e3",
    "",
    None,
]
BAD_TIMES = [
    None,
    "",
    "no signal",
    "2024/02/30-10:00:00",
    "2024/01/01-24:00:00",
    "2024/01/01-10:00:00\n",
]
BAD_TIMES += [
    "2024-01-01 10:00:00",
    "0999/01/01-10:00:00",
    "2024/01/01-10:00:60",
    "２０２４/01/01-10:00:00",
]
# Covers midnight, a leap day, both DST transitions, month boundaries and incorrect clocks.
BASE_TIMES = [
    datetime(2024, 1, 1, 23, 58),
    datetime(2024, 1, 9, 7, 0),
    datetime(2024, 2, 29, 17, 30),
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 12, 19, 0),
    datetime(2024, 3, 31, 23, 29),
    datetime(2024, 4, 2, 8, 0),
    datetime(2024, 4, 30, 23, 30),
    datetime(2023, 11, 5, 0, 59),
    datetime(1500, 1, 1, 18, 0),
]
PAUSES = [0, 0, 60, 120, 121, 240, 600, 720, 1800, 1860, 2460, 3600, 3601]
DURATIONS = [
    0,
    59,
    120,
    120,
    1800,
    1859,
    1860,
    3659,
    3660,
    5459,
    5460,
    36_000,
    700_000,
    -1,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_interval() -> tuple[datetime, datetime]:
        start = choice(BASE_TIMES) + timedelta(seconds=choice(PAUSES))
        return start, start + timedelta(seconds=choice(DURATIONS))

    def make_raw_timestamp(t: datetime) -> str | None:
        unpadded = f"{t.year}/{t.month}/{t.day}-{t.hour}:{t.minute}:{t.second}"
        dotted = f"{t:%Y.%m.%d-%H:%M:%S}"
        return rng.choices(
            [f"{t:%Y/%m/%d-%H:%M:%S}", unpadded, choice(BAD_TIMES), dotted],
            [32, 6, 2, 1],
        )[0]

    def make_trip() -> tuple:
        start, end = make_interval()
        return (
            choice(BIKES),
            choice(RIDERS),
            choice(PLACES),
            make_raw_timestamp(start),
            choice(PLACES),
            make_raw_timestamp(end),
        )

    def make_rider() -> tuple:
        return (
            choice(RIDERS[7:-3] + ["idle", "", None]),
            choice(NAMES),
            choice(PHONES),
            choice(AMOUNTS),
        )

    def make_update(update_id: int) -> tuple:
        return (
            update_id,
            make_interval()[0],
            choice(RIDERS),
            *[choice([value, None, None]) for value in make_rider()[1:]],
        )

    def make_rental(rent_id: int) -> tuple:
        start, end = (
            choice([t] * 12 + [t + timedelta(microseconds=400)] * 3 + [None])
            for t in make_interval()
        )
        return rent_id, choice([1, 1, 1, 1, 2, 3, 4, 5, 99, None]), start, end

    def make_line(fields: tuple) -> str:
        text = ";".join(
            "\\N" if field is None else field.replace("\n", "") for field in fields
        )
        malformed = [
            text + "\r",
            text + ";",
            text + ";x",
            text.rpartition(";")[0],
            text + "\r\r",
            "",
            "\r",
            " ",
            ";;",
        ]
        return choice([text] * 14 + malformed)

    def make_feed(
        name: str, files: list[str], num_lines: int, make_fields
    ) -> list[tuple]:
        return [
            (name, file, i + 1, make_line(make_fields()))
            for file in files
            for i in range(num_lines)
        ]

    updates = [make_update(update_id) for update_id in rng.sample(range(1000), 120)]
    delivery_dates = [
        date(2024, 1, 2),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 5, 9),
    ]
    column_values = [
        ["Arts", " "],
        ["1", "2", "3", "4", "5"],
        NAMES,
        ["F"],
        ["North", "South"],
        ["D1", "D2"],
        AMOUNTS,
    ]
    return {
        "trip_records": [
            (seq, *make_trip(), choice(delivery_dates))
            for seq in rng.sample(range(-50, 5000), 900)
        ],
        "user_info": [(seq, *make_rider()) for seq in rng.sample(range(100), 40)]
        + [(-2, "u0", "O'Hot", "555-0100", "400"), (-1, "u2", "Bo", "555-0109", "6")],
        "bikes": [
            (bid,)
            for bid in [
                "b0",
                "b1",
                "b1",
                "b2",
                "B3",
                "b3  ",
                "b4",
                "unused",
                "",
                None,
                None,
            ]
        ],
        "user_updates": updates + rng.sample(updates, 30),
        "accounts": list(
            enumerate(
                [
                    Decimal(150),
                    Decimal(0),
                    None,
                    Decimal(-1),
                    Decimal("7.5"),
                    Decimal(9),
                ],
                start=1,
            )
        ),
        "rentals": [make_rental(rent_id) for rent_id in rng.sample(range(5000), 400)],
        "file_lines": make_feed(
            "user",
            ["b.txt", "B.txt", "a b+c%41.txt"],
            8,
            lambda: (choice(RIDERS), *make_rider()[1:]),
        )
        + make_feed("record", ["10.txt", "9.txt", "_late.txt", "站.gz"], 90, make_trip)
        + make_feed("bike", ["bikes.txt"], 25, lambda: (choice(BIKES),))
        + make_feed(
            "phone",
            [f"list{n}.txt" for n in range(12)],
            4,
            lambda: (choice(DORMITORIES), choice(PHONES[:6])),
        )
        + [("phone", "header.txt", 1, "doname;phone"), ("bike", "blank.txt", 1, "")],
        "roster_cells": [
            (file, sheet, row, column, choice([*values, *values, "", None]))
            for file in ("a.xls", "B.xls")
            for sheet in range(2)
            for row in range(1, 9)
            for column, values in enumerate([*column_values, ["note", "", None]])
            if rng.random() < (0.1 if row in (1, 5) else 0.9)
        ],
    }
