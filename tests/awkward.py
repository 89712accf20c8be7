"""Small raw tables full of edge cases: ties, boundary values, nulls, duplicates and malformed text.

All data is synthetic, including the corrupted files and responses. Values are drawn from short
lists so that collisions that are rare in real data occur frequently.
"""

import csv
import io
import json
from collections import namedtuple
from datetime import date, datetime, timedelta
from random import Random

from doorstep.functions.geo import SERVICE_LATITUDES, SERVICE_LONGITUDES
from doorstep.ingestion.feeds import DOUBLE, FEEDS, INT, TIMESTAMP, Field
from tests.support import make_arrow_table, at

TOWN_COORDINATES = [
    (-23.5, -46.625),
    (-23.5, -46.5625),
    (-10.03, -50.03),
    (0.0, -60.0),
    (-0.01, -60.0),
]
ZONE_IDS = [
    f"g16_r{int(lat * 16 // 1) + 1440}_c{int(lng * 16 // 1) + 2880}"
    for lat, lng in TOWN_COORDINATES
]
INVALID_ZONE_IDS = ["g16_r0001_c0001", "g16_r10", ""]
ZIP_CODES = [
    "1234",
    " 01234 ",
    "1234.0",
    "1234.0.0",
    "777",
    "",
    "1234567",
    "\t777",
    "9é",
]
STATES = ["AV", "av", "AV ", "ÁV", "BX"]
DRIVER_IDS = ["DRV0126", "DRV0127", "drv0126", "DRV 1", "", "DRV-1", "DRV😀"]
EDGE_CASE_STRINGS = [
    "plain",
    " outer ",
    'say "hi", twice',
    "a\\",
    '\\"',
    "a\n\nb",
    "a\r\nb",
    "😀é",
    '"',
    "#",
]

# Timestamps at and around the boundaries of the calendar, the clean window and the cutoff. The last
# one falls in a DST gap in the test session's time zone.
BOUNDARY_TIMESTAMPS = [
    at("2015-12-31 23:59:59.999999"),
    at("2016-01-01 00:00:00"),
    at("2016-12-31 23:59:59"),
    at("2017-01-01 00:00:00"),
    at("2018-05-31 23:59:59.500000"),
    at("2018-06-01 00:00:00"),
    at("2018-06-01 00:00:00.000001"),
    at("2018-08-31 23:59:59"),
    at("2018-09-01 00:00:00"),
    at("2018-12-31 23:59:59"),
    at("2019-01-01 00:00:00"),
    at("2017-10-15 00:30:00"),
]
HIGH_VOLUME_DATES = [date(2018, 5, 1) + timedelta(day) for day in range(45)]
ORDER_COUNT = 1200


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate every raw table as a shuffled list of named tuples."""
    rng = Random(seed)
    orders = shop_orders(rng)
    tables = {
        "shop_orders": orders,
        "order_items": order_items(rng),
        "shop_customers": shop_customers(rng),
        "geo_points": geo_points(rng),
        "driver_rosters": driver_rosters(rng),
        "delivery_attempts": delivery_attempts(rng, orders),
        "weather_daily": weather_daily(rng),
        "weather_responses": weather_responses(rng),
        "source_files": source_files(rng),
        "load_events": load_events(rng),
        "holiday_responses": holiday_responses(),
        "commercial_events": commercial_events(),
    }
    return {
        name: _to_named_tuples(name, rng.sample(rows, len(rows)))
        for name, rows in tables.items()
    }


def _to_named_tuples(table: str, rows: list[tuple]) -> list[tuple]:
    row_type = namedtuple(table, make_arrow_table([], table).column_names)
    return [row_type(*row) for row in rows]


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.2:
        return rng.choice(BOUNDARY_TIMESTAMPS)
    return at(str(rng.choice(HIGH_VOLUME_DATES))) + timedelta(hours=rng.randrange(24))


def _biased_choice(rng: Random, default, *alternatives, odds: float = 0.8):
    return default if rng.random() < odds else rng.choice(alternatives)


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 5)


def shop_orders(rng: Random) -> list[tuple]:
    orders = []
    for index in range(ORDER_COUNT):
        timestamps = [_random_timestamp(rng)]
        for _ in range(3):
            timestamps.append(
                timestamps[-1] + timedelta(hours=rng.choice([-30, 0, 7, 24, 48, 100]))
            )
        milestones = [
            _biased_choice(rng, timestamp, None, _random_timestamp(rng))
            for timestamp in timestamps[1:]
        ]
        status = _biased_choice(
            rng, "delivered", "Delivered", "shipped", "canceled", "unavailable", ""
        )
        estimated_delivery = timestamps[-1] + timedelta(
            hours=rng.choice([-150, -24, -23, 0, 24, 48])
        )
        customer_id = _biased_choice(rng, f"c{index}", "c0", "nobody")
        orders.append(
            (
                f"o{index}",
                customer_id,
                status,
                timestamps[0],
                *milestones,
                estimated_delivery,
            )
        )
    return orders


def order_items(rng: Random) -> list[tuple]:
    amounts = [0.0, 0.005, 1.005, 2.675, -1.005, 19.99, 1e12]
    items = [
        (
            f"o{_biased_choice(rng, rng.randrange(ORDER_COUNT + 50), 1)}",
            1,
            "p",
            "s",
            BOUNDARY_TIMESTAMPS[3],
        )
        + tuple(rng.choices(amounts, k=2))
        for _ in range(900)
    ]
    return _add_duplicates(rng, items)


def shop_customers(rng: Random) -> list[tuple]:
    return [
        (
            f"c{index}",
            "person",
            _biased_choice(rng, rng.choice(ZIP_CODES), None, "99999", "abroad"),
        )
        + (rng.choice(EDGE_CASE_STRINGS), rng.choice(STATES))
        for index in range(ORDER_COUNT)
    ]


def geo_points(rng: Random) -> list[tuple]:
    corners = [
        (float(lat), float(lng))
        for lat in SERVICE_LATITUDES
        for lng in SERVICE_LONGITUDES
    ]
    out_of_bounds = [(5.00001, -40.0), (-20.0, -75.00001), (48.0, 11.0)]
    points = [
        (
            zip_code,
            *_biased_choice(
                rng,
                TOWN_COORDINATES[index % len(TOWN_COORDINATES)],
                *TOWN_COORDINATES,
                *corners,
                *out_of_bounds,
            ),
        )
        for index, zip_code in enumerate(ZIP_CODES)
        for _ in range(12)
    ]
    points += [("abroad", *point) for point in out_of_bounds]
    points += [
        ("55555", -5.03125 + offset, -40.03125) for offset in (-0.015625, 0.015625, 0.0)
    ]
    points += [
        ("66666", -30 + step // 7 / 16, -70 + step % 7 / 16) for step in range(95)
    ]
    return _add_duplicates(
        rng,
        [
            (*point, rng.choice(EDGE_CASE_STRINGS), rng.choice(STATES))
            for point in points
        ],
    )


def driver_rosters(rng: Random) -> list[tuple]:
    snapshots = [at("2015-06-01 03:00"), at("2017-03-01 03:00"), at("2018-05-20 00:00")]
    snapshots += [at(f"2018-05-21 0{hour}:00:00.25") for hour in range(3)] + [
        at("2019-02-01")
    ]
    hire_dates = [
        date(2016, 1, 2),
        date(2017, 3, 1),
        date(2018, 5, 21),
        date(2020, 1, 1),
    ]
    rows = [
        (
            driver_id,
            rng.choice([*EDGE_CASE_STRINGS, ""]),
            _biased_choice(rng, "car", "van", "Car", "truck"),
            _biased_choice(rng, ZONE_IDS[index % 3], *ZONE_IDS, *INVALID_ZONE_IDS),
            rng.choice(hire_dates),
            _biased_choice(rng, "active", "inactive", "active "),
            snapshot,
        )
        for index, driver_id in enumerate(DRIVER_IDS)
        for snapshot in snapshots
        if rng.random() < 0.85
    ]
    return _add_duplicates(rng, rows)


def delivery_attempts(rng: Random, orders: list[tuple]) -> list[tuple]:
    rows = []
    for order_id, *_, shipped_at, delivered_at, _ in orders[:600]:
        for attempt_number in range(1, rng.choice([2, 2, 3, 5])):
            status = _biased_choice(
                rng, rng.choice(["success", "failed"]), "FAILED", "", odds=0.95
            )
            reason = f"FR0{rng.choice('1125789')}" if status == "failed" else None
            attempted_at = rng.choice(
                [shipped_at, delivered_at, None]
            ) or _random_timestamp(rng)
            rows.append(
                (
                    f"a{len(rows)}",
                    _biased_choice(rng, order_id, "o1", "o1", "lost", odds=0.7),
                    _biased_choice(
                        rng, rng.choice(DRIVER_IDS), None, "stranger", DRIVER_IDS[0]
                    ),
                    _biased_choice(
                        rng, rng.choice(ZONE_IDS[:3]), *ZONE_IDS, *INVALID_ZONE_IDS
                    ),
                    _biased_choice(rng, attempt_number, 0, -1, 1, 9, odds=0.9),
                    attempted_at,
                    status,
                    _biased_choice(
                        rng, reason, None, "FR10", "fr01", "FR09", "", odds=0.9
                    ),
                    _biased_choice(rng, attempted_at, *BOUNDARY_TIMESTAMPS),
                )
            )
    return _add_duplicates(rng, rows)


def weather_daily(rng: Random) -> list[tuple]:
    days = sorted(
        {*HIGH_VOLUME_DATES, *(timestamp.date() for timestamp in BOUNDARY_TIMESTAMPS)}
    )
    days_per_zone = [len(days), len(days), 30, 29, 0, 31, 2, 1]
    rows = []
    for zone_id, day_count in zip(
        ZONE_IDS + INVALID_ZONE_IDS, days_per_zone, strict=True
    ):
        for day in rng.sample(days, day_count):
            for load_index in rng.sample(range(3), rng.choice([1, 1, 2, 3])):
                extremes = (None, -15.0, -10.0, 45.0, 50.0, 55.5)
                temperatures = [
                    _biased_choice(rng, rng.randrange(400) / 10, *extremes)
                    for _ in range(3)
                ]
                precipitation = _biased_choice(
                    rng, rng.randrange(300) / 10, None, -1.0, 20.0, 20.1
                )
                precipitation = 0.0 if zone_id == ZONE_IDS[1] else precipitation
                provider = _biased_choice(rng, "archive", "Archive", odds=0.97)
                rows.append(
                    (
                        zone_id,
                        day,
                        *temperatures,
                        precipitation,
                        provider,
                        at(f"2018-11-0{load_index + 1}"),
                    )
                )
    rows += [
        ("no_readings", day, None, None, None, None, "archive", BOUNDARY_TIMESTAMPS[0])
        for day in days
    ]
    return _add_duplicates(rng, rows)


def make_daily_weather_entry(days: list, reading=20.5) -> dict:
    metrics = [
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "precipitation_sum",
    ]
    return {
        "latitude": 1.5,
        "daily": {"time": days} | {metric: [reading] * len(days) for metric in metrics},
    }


def weather_responses(rng: Random) -> list[tuple]:
    valid_entry = make_daily_weather_entry(["2018-01-01", "2018-01-02"])
    timestamps = [
        "2018-01-01T15:00",
        "2018-01-01T15:00",
        "2018-01-01T15:30",
        "2018-01-02T00:00",
        "noon",
    ]
    hourly_data = {
        "time": [*timestamps, None, "2018-01-03T15:00"],
        "temperature_2m": [1, -2.5, None, None, 9, 9, 1e1],
        "precipitation": [0.1, 0.2, 5, None, 9, 9, None],
    }
    bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html>",
            "[]",
            " { } ",
            "[{}]",
            "[7]",
            "[null]",
        ),
        *(
            json.dumps(valid_entry)[:-9],
            json.dumps(valid_entry) + " x",
            json.dumps([valid_entry]) + "]",
        ),
        *(
            json.dumps(valid_entry) + "," + json.dumps(valid_entry),
            str(valid_entry),
            json.dumps([valid_entry, valid_entry]),
        ),
        *map(
            json.dumps,
            [
                {"daily": []},
                {"daily": {}},
                {"Daily": valid_entry["daily"]},
                [[valid_entry]],
            ],
        ),
        json.dumps({"daily": valid_entry["daily"] | {"time": "2018-01-01"}}),
        json.dumps({"daily": valid_entry["daily"] | {"precipitation_sum": [1]}}),
        json.dumps({"daily": valid_entry["daily"] | {"precipitation_sum": None}}),
        json.dumps({"daily": valid_entry["daily"] | {"wind": [1]}}, indent=2) + "\n",
        json.dumps(make_daily_weather_entry([])),
        json.dumps(
            make_daily_weather_entry(["2018-02-30", "2018-1-1", None, 5, "2018-03-01"])
        ),
        *(
            json.dumps(make_daily_weather_entry(["2018-01-05"], reading))
            for reading in (None, "n/a", True, 45, 45.1)
        ),
        json.dumps({"hourly": hourly_data}),
    ]
    rows = [
        (run, grain, [rng.choice(ZONE_IDS)], 200, body)
        for run, body in enumerate(bodies)
        for grain in ("daily", "hourly")
    ]
    two_zone_body = json.dumps(
        [valid_entry, make_daily_weather_entry(["2018-01-02"], 3)]
    )
    rows += [
        (100, "daily", ZONE_IDS[:2], status, two_zone_body)
        for status in (None, 200, 204, 404, 429, 503)
    ]
    rows += [
        (101, "daily", [ZONE_IDS[0], ZONE_IDS[0]], 200, two_zone_body),
        (102, "daily", [ZONE_IDS[0], None], 200, two_zone_body),
        (103, "daily", [ZONE_IDS[0], "short"], 200, two_zone_body),
        (104, "daily", [], 200, "[]"),
        (
            105,
            "hourly",
            [ZONE_IDS[0], ZONE_IDS[0]],
            200,
            json.dumps([{"hourly": hourly_data}] * 2),
        ),
    ]
    return [(index, *row, BOUNDARY_TIMESTAMPS[0]) for index, row in enumerate(rows)]


def to_csv_bytes(records: list[list[str]], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def _generate_valid_value(rng: Random, field: Field, row_index: int) -> str:
    if field.unique or field.name == "product_category_name":
        return f"key{row_index}"
    choices = {
        INT: ["1", "5", "002"],
        DOUBLE: ["0", "1.005", "2.675", "90.0"],
        TIMESTAMP: ["2016-02-29 23:59:59", "2017-10-15 00:30:00"],
    }.get(field.data_type, ZIP_CODES[:5] if "zip" in field.name else EDGE_CASE_STRINGS)
    value = rng.choice(
        field.allowed or (["AV", "😀é", " a"] if field.length else choices)
    )
    return value if field.required else _biased_choice(rng, value, "")


def generate_valid_records(rng: Random, feed: str, count: int = 4) -> list[list[str]]:
    fields = rng.sample(FEEDS[feed], len(FEEDS[feed]))
    records = [
        [_generate_valid_value(rng, field, row_index) for field in fields]
        for row_index in range(count)
    ]
    return [[field.name for field in fields], *records]


def _corrupt_records(rng: Random, records: list[list[str]]) -> list[list[str]]:
    invalid_values = [
        "",
        "-1",
        "0",
        "6",
        "1.5",
        "12,50",
        " 1",
        "1e3",
        "NaN",
        "99999999999",
        "key0",
    ]
    invalid_values += [
        "Boleto",
        "2018-02-30 00:00:00",
        "2018-01-01",
        "2018-01-01 24:00:00",
        "180.5",
        "1\n",
    ]
    header, *data = records
    data = [
        [_biased_choice(rng, value, *invalid_values, odds=0.6) for value in record]
        for record in data
    ]
    header = _biased_choice(rng, header, ["Renamed", *header[1:]], odds=0.6)
    return [header, *data, data[0], data[1][:2]]


def source_files(rng: Random) -> list[tuple]:
    files = []
    for drop_id in range(6):
        for feed in FEEDS:
            records = generate_valid_records(rng, feed)
            if drop_id == 1:
                records = [["extra", *record] for record in records]
                records = [
                    records[0],
                    [],
                    *records[1:-1],
                    [],
                    [],
                    [*records[-1], "surplus"],
                ]
            if drop_id in (2, 3):
                records = _corrupt_records(rng, records)
            content = to_csv_bytes(
                records[:1] if drop_id == 4 else records, rng.choice(["\n", "\r\n"])
            )
            if (drop_id, feed) not in {(3, "orders"), (5, "sellers")}:
                content = _biased_choice(rng, content, content.rstrip(b"\r\n"))
                files.append((f"drop_{drop_id}/{feed}.csv", drop_id, feed, content))
    sellers_csv = to_csv_bytes(generate_valid_records(rng, "sellers"))
    files += [
        (
            "drop_0/more.CSV",
            0,
            "categories",
            to_csv_bytes(generate_valid_records(rng, "categories", 2)),
        ),
        ("drop_0/more_sellers.csv", 0, "sellers", b"\xef\xbb\xbf" + sellers_csv),
        ("drop_0/other.csv", 0, "Sellers", sellers_csv),
        ("drop_5/unreadable.txt", 5, "sellers", None),
        ("drop_5/sellers.csv.tmp", 5, "sellers", sellers_csv),
        ("drop_5/empty.csv", 5, "sellers", b""),
        ("drop_5/latin.csv", 5, "sellers", "seller_id\nsão".encode("latin-1")),
        ("drop_5/blank.csv", 5, "sellers", b" \t\r\n" + sellers_csv),
        ("drop_6/other.csv", 6, "other", b" "),
    ]
    return [(*file, BOUNDARY_TIMESTAMPS[0]) for file in files]


def load_events(rng: Random) -> list[tuple]:
    timestamps = [
        "2018-11-01",
        "2018-12-31 23:55",
        "2018-12-31 23:55:00.5",
        "2019-01-01 00:01",
    ]
    rows = [
        (
            f"run{run}",
            _biased_choice(rng, f"shop{run % 9}", "Shop0"),
            _biased_choice(rng, f"table{run % 4}", "other"),
            rng.choice(["append", "full_refresh"]),
            rng.choice(["running", "running", "success", "failed", "FAILED"]),
            rng.choice([None, 0, 5]),
            rng.choice([None, "", "disk\nfull"]),
            at(rng.choice(timestamps)),
        )
        for run in range(70)
        for _ in range(rng.choice([1, 1, 2, 8]))
    ]
    return _add_duplicates(rng, rows)


def holiday_responses() -> list[tuple]:
    def make_response_body(*holidays) -> str:
        keys = ("date", "localName", "name", "countryCode")
        return json.dumps(
            [dict(zip(keys, holiday, strict=False)) for holiday in holidays]
        )

    current_body = make_response_body(
        ("2018-05-01", "Dia da Maré", 'Tide "Day"', "BR"),
        ("2018-05-01", "Dia da Maré", "Another Name", "BR"),
        ("2018-05-01", "Zebra", "A Zebra", "BR"),
        ("2018-05-10", "In a Campaign", "Hidden", "BR"),
        ("2018-06-01", "Busy Day", "Busy Day", "BR"),
        ("2018-12-31", "Busy Day", "Busy Day", "BR"),
        ("2018-02-30", "Impossible", "Impossible", "BR"),
        ("2018-5-2", "Loose", "Loose", "BR"),
        ("2018-05-03", None, "Nameless", "BR"),
        ("2018-05-04", "Abroad", "Abroad", "br"),
        ("2018-05-05", "Stateless", "Stateless"),
    )
    stale_body = make_response_body(("2018-05-20", "Outdated", "Outdated", "BR"))
    return [
        (1, 2018, 200, stale_body, at("2018-11-02")),
        (2, 2018, 200, current_body, at("2018-11-02")),
        (3, 2018, 200, stale_body, at("2018-11-01")),
        (4, 2018, 200, stale_body[:-1], at("2018-11-03")),
        (5, 2018, 200, stale_body[1:-1], at("2018-11-03")),
        (6, 2018, 200, "[]", at("2018-11-03")),
        (7, 2018, 500, stale_body, at("2018-11-03")),
        (8, 2017, None, None, at("2018-11-03")),
        (9, 2016, 200, "[7, null]", at("2018-11-03")),
    ]


def commercial_events() -> list[tuple]:
    return [
        ("Long", date(2018, 5, 8), date(2018, 5, 16)),
        ("inner", date(2018, 5, 12), date(2018, 5, 13)),
        ("Twin", date(2018, 5, 12), date(2018, 5, 12)),
        ("Backwards", date(2018, 5, 30), date(2018, 5, 25)),
        ("Peak", date(2018, 5, 31), date(2018, 5, 31)),
        ("Year Turn", date(2018, 12, 30), date(2019, 1, 2)),
    ]
