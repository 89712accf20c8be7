"""Test that partition sizes stay bounded as tables grow and that shuffle volume is minimal."""

from collections import Counter
from datetime import date, timedelta

import pytest

from doorstep.ingestion.fleet import validate_attempts
from doorstep.marts import attempts, dimensions
from doorstep.operators import frames, key_sets
from doorstep.plans.models import Models
from doorstep.plans.warehouse import Warehouse
from doorstep.quality import model_tests
from doorstep.staging import fleet
from tests.support import (
    assert_same_rows,
    at,
    configured,
    make_dataframe,
    collect_rows,
    sum_shuffle_metric,
    write_tables,
)

DAYS = [date(2018, 1, 1) + timedelta(n) for n in range(100)]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1000)


@pytest.fixture
def no_automatic_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def weather_dir(tmp_path_factory) -> str:
    """Write 100 days of weather for each of 400 zones and return the data directory."""
    weather_rows = [
        (f"z{zone}", day, float(day.day), 0.0, 40.0, 1.0, "archive", at("2018-11-01"))
        for zone in range(400)
        for day in DAYS
    ]
    return write_tables(tmp_path_factory.mktemp("weather"), weather_daily=weather_rows)


def count_rows_per_partition(df) -> Counter:
    return Counter(
        row[0] for row in collect_rows(df.selectExpr("spark_partition_id()", "*"))
    )


@pytest.mark.parametrize("kept", [(), ("stage_weather",)])
def test_rated_weather_partitions_are_sized_by_row_count(
    spark, weather_dir, small_tasks, kept
):
    models = Models(spark, weather_dir)
    models.keep(*kept)
    partition_sizes = count_rows_per_partition(models.rated_weather)
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 2500


def test_driver_daily_partitions_are_sized_by_row_count(spark, tmp_path, small_tasks):
    hire_date = date(2018, 9, 23)
    rosters = [
        (f"d{n}", "x", "van", "z", hire_date, "active", at("2018-10-01"))
        for n in range(400)
    ]
    models = Models(
        spark, write_tables(tmp_path, driver_rosters=rosters, delivery_attempts=[])
    )
    partition_sizes = count_rows_per_partition(models.fact_driver_daily)
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 2500


def test_uniqueness_check_avoids_shuffling_every_zone_day(spark, weather_dir):
    weather_df = Models(spark, weather_dir).raw("weather_daily")
    duplicates_df = weather_df.where("zone_id = 'z7' AND day(weather_date) = 31")
    test = model_tests.Unique("days", "weather_date", together_with=("zone_id",))
    report_df = model_tests.report([test], {"days": weather_df.union(duplicates_df)})
    assert sum_shuffle_metric(report_df) < 2000
    assert report_df.first().failures == 2


@pytest.mark.parametrize("slots", [1, key_sets.SLOTS])
@pytest.mark.parametrize("keys", [("name", "n"), ("n", "name")])
def test_find_duplicate_keys_is_exact_for_any_slot_count(
    spark, monkeypatch, slots, keys
):
    monkeypatch.setattr(key_sets, "SLOTS", slots)
    pairs = [
        (name, n)
        for name in ("a", "b", None)
        for n in (-65, -1, 0, 63, 64, 1 << 40, None)
    ]
    rows = pairs + pairs[::2] + pairs[::3]
    duplicates_df = key_sets.find_duplicate_keys(
        make_dataframe(spark, rows, "name string, n bigint"), keys
    )
    expected = [(*key, count) for key, count in Counter(rows).items() if count > 1]
    assert_same_rows(duplicates_df.select("name", "n", "count"), expected)


@pytest.mark.parametrize("slots", [1, key_sets.SLOTS])
def test_unreferenced_weather_is_not_shuffled(
    spark, weather_dir, monkeypatch, no_automatic_broadcasts, slots
):
    monkeypatch.setattr(key_sets, "SLOTS", slots)
    deliveries = [
        ("z1", at("2018-01-05")),
        ("z2", at("2018-03-09")),
        (None, at("2018-01-05")),
    ]
    orders_df = make_dataframe(
        spark, [*deliveries, ("z3", None)], "zone_id string, delivered_at timestamp_ntz"
    )
    weather_df = Models(spark, weather_dir).raw("weather_daily")
    filtered_df = dimensions.filter_referenced_weather(
        weather_df, orders_df, orders_df.toDF("zone_id", "attempt_timestamp")
    )
    assert sum_shuffle_metric(filtered_df, carrying="temp_avg_c") < 2000
    assert_same_rows(
        filtered_df.select("zone_id", "temp_avg_c"), [("z1", 5.0), ("z2", 9.0)]
    )


def test_attempts_join_weather_by_date_block(
    spark, weather_dir, no_automatic_broadcasts
):
    timestamps = [
        "2017-12-31 23:59",
        "2018-01-01",
        "2018-04-10 23:59",
        "2018-04-11",
        "1969-12-31",
    ]
    attempt_rows = [
        (ts, "o", None, "z1", 1, at(ts), "success", None, at(ts)) for ts in timestamps
    ]
    models = Models(spark, weather_dir)
    models.stage_rosters = fleet.rosters(make_dataframe(spark, [], "driver_rosters"))
    fact_df = attempts.with_dimension_keys(
        make_dataframe(spark, attempt_rows, "delivery_attempts"),
        make_dataframe(spark, [], "zone_id string, zone_key string"),
        models.raw("weather_daily"),
        models.driver_versions,
        models.settings.calendar,
    )
    assert sum_shuffle_metric(fact_df) < 2000
    assert {row.attempt_id for row in fact_df.collect() if row.weather_key} == set(
        timestamps[1:3]
    )


def test_weather_is_shuffled_once_for_staging_and_rating(spark, weather_dir):
    warehouse = Warehouse(spark, weather_dir).with_one_weather_shuffle()
    stored_df = warehouse.store("stage_weather")
    assert_same_rows(stored_df, Models(spark, weather_dir).stage_weather)
    assert sum_shuffle_metric(warehouse.rated_weather) == 0
    assert all(file.endswith(".zstd.parquet") for file in stored_df.inputFiles())


def test_model_tests_on_same_key_share_one_shuffle(spark):
    parent_df = spark.range(0, 1000, 1, 1).selectExpr("md5(string(id)) AS key")
    child_rows = [
        (parent_df.first().key,),
        (parent_df.first().key.upper(),),
        ("x" * 32,),
        ("x" * 32,),
        (None,),
    ]
    models = {
        "parent": parent_df,
        "child": make_dataframe(spark, child_rows, "key string"),
    }
    tests = [
        model_tests.Unique("parent", "key"),
        model_tests.Relationship("child", "key", "parent", "key"),
        model_tests.Relationship("child", "key", "parent", "key", where="key < 'x'"),
    ]
    report_df = model_tests.report(tests, models)
    assert sum_shuffle_metric(report_df) < 1100
    assert [row.failures for row in report_df.collect()] == [0, 3, 1]


def test_distinct_key_count_by_block_is_exact(spark, weather_dir):
    keys_df = (
        Models(spark, weather_dir)
        .raw("weather_daily")
        .select("zone_id", "weather_date")
    )
    edge_cases = [
        ("z1", DAYS[0]),
        (None, DAYS[0]),
        ("z1", None),
        ("z1", date(1900, 1, 1)),
    ]
    keys_df = keys_df.union(
        make_dataframe(spark, edge_cases, "zone_id string, weather_date date")
    )
    counts_df = key_sets.count_rows_and_keys(keys_df, keys_df.columns)
    assert sum_shuffle_metric(counts_df) < 2000
    assert collect_rows(counts_df) == [(40_004, 40_001)]
    assert collect_rows(
        key_sets.count_rows_and_keys(keys_df, keys_df.columns[::-1])
    ) == [(40_004, 40_001)]
    assert collect_rows(
        key_sets.count_rows_and_keys(keys_df.limit(0), keys_df.columns)
    ) == [(0, 0)]


def test_weather_unreferenced_by_merged_facts_is_not_shuffled(
    spark, no_automatic_broadcasts
):
    weather_df = spark.range(10_000).selectExpr(
        "id AS reading", "md5(string(id)) AS weather_key"
    )
    attempts_df = spark.range(3).selectExpr("md5(string(nullif(id, 0))) AS weather_key")
    orders_df = spark.range(2, 4).selectExpr("md5(string(id)) AS delivery_weather_key")
    filtered_df = dimensions.filter_weather_by_fact_keys(
        weather_df, orders_df, attempts_df
    )
    assert sum_shuffle_metric(filtered_df, carrying="reading") < 100
    assert_same_rows(filtered_df.select("reading"), [(1,), (2,), (3,)])


def test_correctly_numbered_attempts_are_validated_without_shuffle(
    spark, no_automatic_broadcasts
):
    ts, zone_id = at("2018-01-01"), "g16_r1115_c2091"
    attempt_keys = [(f"a{n}", f"o{n}", 1) for n in range(1000)] + [("gap", "o7", 3)]
    attempt_rows = [
        (*ids, "d", zone_id, number, ts, "success", None, ts)
        for *ids, number in attempt_keys
    ]
    validated_df = validate_attempts(
        make_dataframe(spark, attempt_rows, "delivery_attempts")
    )
    assert sum_shuffle_metric(validated_df) < 100
    assert validated_df.count() == 1001
    assert {
        row.attempt_id for row in validated_df.collect() if not row.is_accepted
    } == {"a7", "gap"}
