"""Test row-level expressions on edge cases that break lenient or approximate implementations."""

import csv
import io
import json
from datetime import date
from hashlib import md5
from random import Random

import pytest

from doorstep.functions import dates, geo, keys, parsing
from doorstep.functions.sql import literal
from doorstep.settings import DEFAULT_SETTINGS, DateRange
from tests.support import at, make_dataframe, collect_rows


def evaluate(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result for _, result in sorted(collect_rows(df.selectExpr("place", expression)))
    ]


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "\n",
        "",
        1e-7,
        -3,
        True,
        None,
        date(2018, 1, 1),
    ]
    values.append(at("2018-01-01 00:00:00.000001"))
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]


def test_zip_codes_are_normalized_without_truncation(spark):
    expected = {
        "1234": "01234",
        " 01234 ": "01234",
        "1234.0": "01234",
        "1.0.0": "001.0",
        "1234567": "1234567",
        "": "00000",
        "\t1": "000\t1",
        None: None,
    }
    assert evaluate(spark, geo.normalize_zip("value"), expected) == list(
        expected.values()
    )


def test_grid_cell_includes_south_and_west_boundaries(spark):
    zone_ids = evaluate(
        spark, geo.zone_id_at("value", "value"), [0.0, -0.0001, 0.0625], "double"
    )
    assert zone_ids == ["g16_r1440_c2880", "g16_r1439_c2879", "g16_r1441_c2881"]


def test_great_circle_distances(spark):
    distance_expr = geo.great_circle_km("0", "0", "0", "value")
    actual = evaluate(spark, distance_expr, [0.0, 1.0, 180.0], "double")
    assert actual == pytest.approx([0, 111.194927, 20015.086796])


def test_date_key_is_null_outside_calendar_range(spark):
    timestamps = [
        at("2015-12-31 23:59:59"),
        at("2016-01-01"),
        at("2018-12-31 23:59:59"),
        None,
    ]
    key_expr = keys.date_key("value", DEFAULT_SETTINGS.calendar)
    assert evaluate(spark, key_expr, timestamps, "timestamp_ntz") == [
        None,
        20160101,
        20181231,
        None,
    ]


def test_weather_key_hashes_zone_and_day(spark):
    key_expr = keys.weather_key("'zone'", "value")
    actual = evaluate(spark, key_expr, [at("2018-03-04 23:59"), None], "timestamp_ntz")
    assert actual == [md5(b"zone-2018-03-04").hexdigest(), None]


def test_durations_preserve_fractional_hours_and_ignore_dst(spark):
    hours_expr = dates.hours_between(literal(at("2017-10-14 23:00")), "value")
    end_times = [at("2017-10-15 00:30"), at("2017-10-14 22:59:59.640000")]
    assert evaluate(spark, hours_expr, end_times, "timestamp_ntz") == pytest.approx(
        [1.5, -0.0001]
    )


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_int,
            {"-7": -7, "007": 7},
            ["1.0", " 1", "1\n", "", "2147483648", "٣"],
        ),
        (
            parsing.parse_decimal,
            {"1.50": 1.5, "-2": -2.0},
            ["12,50", "1e3", "NaN", "1d", "."],
        ),
        (parsing.parse_number, {"1.5E2": 150.0}, ["Infinity", "true", "0x10"]),
        (
            parsing.parse_date,
            {"2016-02-29": date(2016, 2, 29)},
            ["2018-02-29", "2018", "2018-1-1"],
        ),
        (
            parsing.parse_timestamp,
            {"2018-01-01 23:59:59": at("2018-01-01 23:59:59")},
            [
                "2018-01-01",
                "2018-01-01T00:00:00",
                "2018-01-01 24:00:00",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parse, readable, unreadable):
    actual = evaluate(spark, parse("value"), [*readable, *unreadable])
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng = Random(3)
    tokens = ["a", " ", ",", '"', '""', "\\", "\n", "\r\n", "\n\n", "é", "😀", "\0"]

    def generate_field() -> str:
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    tables = [
        [[generate_field() for _ in range(3)] for _ in range(5)] for _ in range(300)
    ]
    tables.append([["long", '"\n' * 200_000]])
    csv_texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n", "\r\n\n"])
        ).writerows(table)
        csv_texts.append(buffer.getvalue())
    parse_expr = f"transform({parsing.split_csv_records('value')}, line -> {parsing.parse_csv_fields('line')})"
    assert evaluate(spark, parse_expr, csv_texts) == tables


def test_split_json_array_requires_single_valid_array(spark):
    texts = [
        "[1]",
        ' {"a": 1}\n',
        "[1] x",
        "[1]]",
        "[1],0]",
        "{},{}",
        "[1",
        "['a']",
        "[1,]",
        "",
    ]
    texts += [
        ' [{"a": 1, "a": 2}]\n',
        "[1],[2]",
        "[NaN]",
        "[01]",
        '[{"a": [tru]}]',
        "null",
        "[]",
    ]

    def is_json_array(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), list)
        except ValueError:
            return False

    actual = evaluate(spark, f"{parsing.split_json_array('value')} IS NOT NULL", texts)
    assert actual == [is_json_array(text) for text in texts]


def test_date_range_round_trips_and_rejects_end_before_start():
    assert DateRange.parse(str(DEFAULT_SETTINGS.calendar)) == DEFAULT_SETTINGS.calendar
    with pytest.raises(ValueError, match="ends before it starts"):
        DateRange.parse("2018-01-02/2018-01-01")
