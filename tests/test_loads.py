"""Tests for the run ledger, load locking, and rerun or interrupted loads."""

from datetime import date, timedelta
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from doorstep import errors
from doorstep.ingestion import ledger, loads, queries
from doorstep.ingestion.feeds import FEEDS
from doorstep.ingestion.landing import LandingArea, LoadMode
from tests import awkward, export_model
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    run_sql_definition,
    make_dataframe,
    collect_rows,
    stopped_before_publishing,
    write_tables,
)


def make_roster(spark, *vehicle_types: str, day: str = "2018-01-01"):
    rows = [
        (
            f"d{n}",
            "Name",
            vehicle_type,
            awkward.ZONE_IDS[0],
            date(2017, 1, 1),
            "active",
            at(day),
        )
        for n, vehicle_type in enumerate(vehicle_types)
    ]
    return make_dataframe(spark, rows, "driver_rosters")


def make_running_load_event(spark, minutes: float):
    started_at = ledger.utc_now() - timedelta(minutes=minutes)
    message = (
        "earlier",
        "fleet",
        "drivers",
        "full_refresh",
        "running",
        None,
        None,
        started_at,
    )
    return make_dataframe(spark, [message], "load_events")


def get_run_history(landing: LandingArea) -> list[tuple]:
    runs_df = landing.ledger.runs().orderBy("started_at")
    return collect_rows(
        runs_df.selectExpr(
            "run_status", "row_count", "split_part(error_message, ':', 1)"
        )
    )


def test_ledger_upsert_is_independent_of_batching_and_replays(spark, tmp_path):
    messages = awkward.load_events(Random(5))
    run_ledger = ledger.RunLedger(spark, str(tmp_path / "ledger"))
    for batch in (messages[::2], messages[1::2], messages[::3]):
        run_ledger.upsert(make_dataframe(spark, batch, "load_events"))
    expected = run_sql_definition(
        "load_ledger", write_tables(tmp_path, load_events=messages)
    )
    assert_same_rows(run_ledger.runs(), expected)


def test_ledger_compacts_after_max_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_MAX_APPENDS", 3)
    landing = LandingArea(spark, tmp_path)
    for row_count in (1, 2):
        with landing.loading("fleet", ["drivers"], LoadMode.APPEND) as load:
            load.succeed("drivers", row_count)
    assert get_run_history(landing) == [("success", 1, None), ("success", 2, None)]
    assert len(landing.ledger.runs().inputFiles()) == 1


def test_roster_ingestion_lands_and_caches_valid_rows_and_quarantines_invalid(
    spark, tmp_path
):
    landing = LandingArea(spark, tmp_path)
    older_roster_df = make_roster(spark, "van", "van", "van", day="2017-12-01")
    loads.ingest_roster(
        make_roster(spark, "car", "truck").union(older_roster_df), landing
    )
    landed_df = landing.table("fleet", "drivers").read()
    assert collect_rows(landed_df.select("driver_id", "vehicle_type")) == [
        ("d0", "car")
    ]
    assert_same_rows(landing.cache("drivers").read(), landed_df)
    rejected_df = landing.quarantine("drivers").read()
    assert collect_rows(rejected_df.select("driver_id", "broken_rules")) == [
        ("d1", "vehicle_type")
    ]

    loads.ingest_roster(make_roster(spark, "truck"), landing)
    assert_same_rows(landing.table("fleet", "drivers").read(), landed_df)
    assert_same_rows(landing.cache("drivers").read(), landed_df)
    assert get_run_history(landing) == [
        ("success", 1, None),
        ("failed", None, "EmptyWriteError"),
    ]


def test_inputs_with_extra_or_missing_columns_are_rejected(spark, tmp_path):
    landing = LandingArea(spark, tmp_path)
    with pytest.raises(errors.ColumnMismatchError):
        loads.ingest_roster(
            make_roster(spark, "car").selectExpr("*", "1 AS extra"), landing
        )
    with pytest.raises(errors.ColumnMismatchError):
        loads.ingest_attempts(
            make_dataframe(spark, [], "delivery_attempts").drop("zone_id"), landing
        )


def test_running_load_locks_only_its_target_table(spark, tmp_path):
    landing = LandingArea(spark, tmp_path)
    landing.ledger.upsert(make_running_load_event(spark, minutes=1))
    with pytest.raises(errors.LoadInProgressError, match="fleet.drivers"):
        loads.ingest_roster(make_roster(spark, "car"), landing)
    assert not landing.table("fleet", "drivers").exists
    with landing.loading("fleet", ["delivery_attempts"], LoadMode.APPEND) as load:
        load.succeed("delivery_attempts", 0)


def test_stale_lock_is_ignored_with_warning(spark, tmp_path, caplog):
    landing = LandingArea(spark, tmp_path)
    landing.ledger.upsert(make_running_load_event(spark, minutes=5))
    assert loads.ingest_roster(make_roster(spark, "car"), landing).row_counts == {
        "drivers": 1
    }
    assert "never ended" in caplog.text


def test_lock_is_held_until_configured_timeout(spark, tmp_path):
    landing = LandingArea(spark, tmp_path, lock_minutes=600)
    landing.ledger.upsert(make_running_load_event(spark, minutes=500))
    with pytest.raises(errors.LoadInProgressError):
        loads.ingest_roster(make_roster(spark, "car"), landing)


def test_append_inserts_only_new_keys(spark, tmp_path):
    landing = LandingArea(spark, tmp_path)
    for batch_df in (spark.range(3), spark.range(5)):
        with landing.loading("fleet", ["numbers"], "append") as load:
            load.land("numbers", batch_df, keys=["id"])
    assert landing.table("fleet", "numbers").read().count() == 5
    assert get_run_history(landing) == [("success", 3, None), ("success", 2, None)]


def test_invalid_target_fails_before_reading_sources(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError, match="directory|Mkdirs"):
        queries.ingestion_run(
            spark, str(tmp_path / "no_sources"), str(tmp_path / "file")
        )


def test_rerun_completes_interrupted_ingestion_without_weather_source(spark, tmp_path):
    tables = awkward.generate_tables()
    sources = {
        name: tables[name]
        for name in ("source_files", "driver_rosters", "delivery_attempts")
    }
    data_dir = write_tables(tmp_path / "raw", **sources)
    target_dir = str(tmp_path / "target")
    with stopped_before_publishing("fleet/delivery_attempts"), pytest.raises(Stop):
        queries.ingestion_run(spark, data_dir, target_dir)
    landing = LandingArea(spark, target_dir)
    assert ("failed", None, "Stop") in get_run_history(landing)

    summary_df = queries.ingestion_run(spark, data_dir, target_dir)
    landed_by_feed = export_model.compute_expected_results(data_dir).landed
    expected_counts = {("shop", feed): len(landed_by_feed[feed]) for feed in FEEDS} | {
        ("fleet", name): sum(
            run_sql_definition(job, data_dir)["is_accepted"].to_pylist()
        )
        for name, job in [
            ("drivers", "ingest_driver_roster"),
            ("delivery_attempts", "ingest_delivery_attempts"),
        ]
    }
    assert_same_rows(
        summary_df,
        [
            ("weather", "weather_daily", 0, 0),
            *((*key, n, None) for key, n in expected_counts.items()),
        ],
    )
    assert {
        key: landing.table(*key).read().count() for key in expected_counts
    } == expected_counts
