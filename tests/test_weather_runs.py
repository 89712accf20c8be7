"""Tests for batched weather ingestion and recovery from interruption at any stage."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from doorstep import errors
from doorstep.ingestion import weather_responses, weather_rules
from doorstep.ingestion.landing import LandingArea
from doorstep.ingestion.queries import ingest_weather_runs
from doorstep.ingestion.weather_runs import land_next_runs, read_landed_runs
from doorstep.sources.tables import Table
from tests.awkward import ZONE_IDS, make_daily_weather_entry
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    collect_rows,
    stopped_before_publishing,
)

OUT_OF_RANGE_TEMPERATURE = 60


def responses(spark, readings_by_run: dict[int, float]):
    rows = [
        (
            run_id,
            run_id,
            "daily",
            ZONE_IDS[:1],
            200,
            json.dumps(make_daily_weather_entry(["2018-01-01"], reading)),
        )
        + (at("2018-11-01"),)
        for run_id, reading in readings_by_run.items()
    ]
    return make_dataframe(spark, rows, "weather_responses")


def get_run_ids(df) -> list[int]:
    return sorted(run_id for (run_id,) in collect_rows(df.select("fetch_run_id")))


def test_landing_respects_max_runs_and_includes_late_arriving_runs(spark, tmp_path):
    landing_area = LandingArea(spark, tmp_path)
    readings_by_run = {2: 20, 3: OUT_OF_RANGE_TEMPERATURE, 4: 20}
    assert land_next_runs(responses(spark, readings_by_run), landing_area, max_runs=2)
    assert get_run_ids(read_landed_runs(landing_area)) == [2]
    assert not land_next_runs(
        responses(spark, readings_by_run | {1: 20}), landing_area, max_runs=2
    )
    assert not land_next_runs(
        responses(spark, readings_by_run), landing_area, max_runs=2
    )
    assert get_run_ids(read_landed_runs(landing_area)) == [1, 2, 4]
    assert set(get_run_ids(landing_area.quarantine("weather_daily").read())) == {3}
    assert_same_rows(landing_area.ledger.runs().select("row_count"), [(1,), (2,)])


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopped_before_publishing("landing/weather/weather_daily"),
        lambda: patch.object(Table, "annotate", side_effect=Stop),
    ],
    ids=["before landing", "before the checkpoint"],
)
def test_restart_does_not_lose_or_duplicate_runs(spark, tmp_path, stop):
    landing_area = LandingArea(spark, tmp_path)
    responses_df = responses(spark, {1: 20, 2: -1, 3: 20})
    with stop(), pytest.raises(Stop):
        land_next_runs(responses_df, landing_area)
    assert not land_next_runs(responses_df, landing_area, max_runs=1)
    assert get_run_ids(read_landed_runs(landing_area)) == [1, 3]
    assert get_run_ids(landing_area.quarantine("weather_daily").read()) == [2]
    assert_same_rows(
        landing_area.cache("fetched_weather").read(), read_landed_runs(landing_area)
    )


def test_ingestion_catches_up_after_partial_and_interrupted_loads(
    spark, awkward_dir, tmp_path
):
    expected = run_sql_definition("ingest_weather_runs", awkward_dir)
    first_batch_df = ingest_weather_runs(spark, awkward_dir, tmp_path, max_runs=29)
    assert 0 < first_batch_df.count() < expected.num_rows
    with stopped_before_publishing("cache/fetched_weather"), pytest.raises(Stop):
        ingest_weather_runs(spark, awkward_dir, tmp_path, max_runs=1)
    assert_same_rows(ingest_weather_runs(spark, awkward_dir, tmp_path), expected)


def test_run_with_late_arriving_responses_matches_full_load(spark, tmp_path):
    landing_area = LandingArea(spark, tmp_path)
    initial_df = responses(spark, {1: 20, 2: 20, 3: 20})
    late_df = responses(spark, {1: 21, 2: OUT_OF_RANGE_TEMPERATURE}).withColumn(
        "zone_ids", lit(ZONE_IDS[1:2])
    )
    land_next_runs(initial_df, landing_area)
    with stopped_before_publishing("cache/fetched_weather"), pytest.raises(Stop):
        land_next_runs(initial_df.union(late_df), landing_area)
    assert not land_next_runs(initial_df.union(late_df), landing_area)
    assert get_run_ids(read_landed_runs(landing_area)) == [1, 1, 3]
    assert_same_rows(
        landing_area.cache("fetched_weather").read(), read_landed_runs(landing_area)
    )


def test_response_validation_accepts_duplicate_json_keys_and_large_values(spark):
    valid_body = json.dumps(make_daily_weather_entry(["2018-01-01"]))
    extra_fields = ['"note":1,"note":2', '"daily":{}', f'"note":"{"x" * 20_000_100}"']
    extra_fields += [f'"note":{"9" * 2000}', f'"note":{"[" * 900}{"]" * 900}']
    verdicts = {f"{{{field},{valid_body[1:]}": "ok" for field in extra_fields} | {
        f"{valid_body},{valid_body}": "bad_json",
        valid_body.replace("20.5", "tru"): "bad_json",
        json.dumps([valid_body]): "missing_key",
    }
    rows = [
        (n, 1, "daily", ZONE_IDS[:1], 200, body, None)
        for n, body in enumerate(verdicts)
    ]
    validated_df = weather_responses.validate_responses(
        make_dataframe(spark, rows, "weather_responses")
    )
    assert_same_rows(
        validated_df.select("response_id", "verdict"), enumerate(verdicts.values())
    )


def test_rejects_landed_weather_with_mismatched_columns(spark):
    with pytest.raises(errors.ColumnMismatchError):
        weather_rules.find_landed_failures(
            make_dataframe(spark, [], "weather_daily").drop("provider")
        )
