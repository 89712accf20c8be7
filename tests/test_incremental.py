"""Incremental updates must match a full build, regardless of how input is batched or replayed."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from doorstep.marts import incremental, queries
from doorstep.operators.joins import PREFILTER_SIZE_RATIO
from doorstep.plans import updates
from doorstep.plans.models import Models
from doorstep.plans.warehouse import Warehouse
from doorstep.sources.scratch import materialize
from tests import awkward
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    configured,
    run_sql_definition,
    append_files,
    get_physical_plan,
    collect_rows,
    stopped_before_publishing,
    write_tables,
)


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path):
    return Warehouse(spark, awkward_dir, tmp_path)


def test_incremental_history_matches_full_build_after_replays_and_interruption(
    warehouse, awkward_dir
):
    def merge_batch(condition: str) -> None:
        rosters_df = warehouse.stage_rosters.where(condition)
        incremental.merge_rosters(warehouse.table("driver_history"), rosters_df)

    merge_batch("snapshot_at < '2018-01-01'")
    with stopped_before_publishing("driver_history"), pytest.raises(Stop):
        merge_batch("true")
    merge_batch("snapshot_at < '2018-05-21 01:00'")
    merge_batch("snapshot_at < '2018-01-01'")
    merge_batch("snapshot_at >= '2018-05-21'")
    merge_batch("true")
    history_df = warehouse.table("driver_history").read()
    assert_same_rows(history_df, run_sql_definition("driver_history", awkward_dir))


def test_history_matches_full_build_with_late_arriving_and_future_dated_rosters(
    spark, tmp_path
):
    rosters = awkward.generate_tables()["driver_rosters"]
    future_rows = [
        rosters[0]._replace(snapshot_at=at("2031-01-01"), vehicle_type="rocket")
    ]
    late_timestamps = set(sorted({row.snapshot_at for row in rosters})[1::2])
    batches = [
        [row for row in rosters if (row.snapshot_at in late_timestamps) == is_late]
        for is_late in (0, 1)
    ]
    for index, batch in enumerate([batches[0] + future_rows, batches[1]]):
        data_dir = write_tables(tmp_path / str(index), driver_rosters=batch)
        history_df = queries.driver_history(spark, data_dir, tmp_path)
    full_data_dir = write_tables(
        tmp_path / "whole", driver_rosters=rosters + future_rows
    )
    assert_same_rows(history_df, run_sql_definition("driver_history", full_data_dir))
    assert (
        queries.driver_history(spark, full_data_dir, tmp_path).inputFiles()
        == history_df.inputFiles()
    )


def test_merges_label_row_actions_and_rerun_without_geo_points(spark, tmp_path):
    tables = awkward.generate_tables()
    target_dir = tmp_path / "target"
    base_time = at("2018-01-05")
    later_time = at("2018-05-05")

    def make_order(order_id: str, status: str, delivered_at=None) -> tuple:
        return (
            order_id,
            "c",
            status,
            base_time,
            base_time,
            base_time,
            delivered_at,
            base_time,
        )

    def make_attempt(
        attempt_id: str, order_id: str, attempt_number: int, timestamp=base_time
    ) -> tuple:
        return (
            attempt_id,
            order_id,
            "d",
            awkward.ZONE_IDS[0],
            attempt_number,
            timestamp,
            "failed",
            "FR01",
            later_time,
        )

    initial_orders = [
        make_order("done", "delivered", base_time),
        make_order("off", "canceled"),
    ]
    initial_orders += [
        make_order(order_id, "shipped") for order_id in ("arrives", "waits", "absent")
    ]
    initial_attempts = [make_attempt("a1", "a", 1), make_attempt("b1", "b", 1)]
    tables |= {"shop_orders": initial_orders, "delivery_attempts": initial_attempts}
    initial_dir = write_tables(tmp_path / "1", **tables)
    queries.order_fact_merge(spark, initial_dir, target_dir)
    queries.attempt_fact_incremental(spark, initial_dir, target_dir)

    del tables["geo_points"]
    tables["shop_orders"] = [
        make_order(order_id, "shipped") for order_id in ("done", "off", "waits", "new")
    ]
    tables["shop_orders"].append(make_order("arrives", "delivered", later_time))
    tables["delivery_attempts"] = [
        *initial_attempts,
        make_attempt("a2", "a", 2, later_time),
        make_attempt("c1", "c", 1),
    ]
    updated_dir = write_tables(tmp_path / "2", **tables)
    orders_df = queries.order_fact_merge(spark, updated_dir, target_dir)
    assert sorted(
        collect_rows(orders_df.select("order_id", "order_status", "merge_action"))
    ) == [
        ("absent", "shipped", "kept"),
        ("arrives", "delivered", "updated"),
        ("done", "delivered", "kept"),
        ("new", "shipped", "inserted"),
        ("off", "canceled", "kept"),
        ("waits", "shipped", "updated"),
    ]
    attempts_df = queries.attempt_fact_incremental(spark, updated_dir, target_dir)
    assert sorted(
        collect_rows(
            attempts_df.select("attempt_id", "is_final_attempt", "load_action")
        )
    ) == [
        ("a1", False, "updated"),
        ("a2", True, "inserted"),
        ("b1", True, "kept"),
        ("c1", True, "inserted"),
    ]


def test_history_handles_multiple_snapshots_per_driver_per_day(spark, tmp_path):
    rng = Random(6)
    rosters = [
        (
            driver_id,
            f"Name {hour}",
            rng.choice(["car", "car", "van"]),
            "zone",
            date.min,
            "active",
        )
        + (at("2018-01-01") + timedelta(hours=hour),)
        for driver_id, snapshot_count in (("busy", 400), ("rare", 60))
        for hour in rng.sample(range(24 * 60), snapshot_count)
    ]
    data_dir = write_tables(tmp_path, driver_rosters=rosters)
    assert_same_rows(
        queries.driver_history(spark, data_dir),
        run_sql_definition("driver_history", data_dir),
    )


def test_skewed_driver_day_is_distributed_across_partitions(spark, tmp_path):
    rng = Random(7)
    # The first hour of this day falls in a DST gap in the session time zone.
    rosters = [
        ("busy", "Name", rng.choice(["car"] * 9 + ["van"]), "zone", date.min, "active")
        + (at("2017-10-15") + timedelta(seconds=second),)
        for second in rng.sample(range(3 * 3600), 4000)
    ]
    data_dir = write_tables(tmp_path, driver_rosters=rosters)
    history_df = Models(spark, data_dir).driver_history
    assert_same_rows(history_df, run_sql_definition("driver_history", data_dir))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            collect_rows(history_df.selectExpr("spark_partition_id()"))
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_orders_merge_in_batches_without_rewriting_closed_orders(
    warehouse, awkward_dir
):
    fact_table = warehouse.table("fact_order_lifecycle")
    snapshot_df = queries.order_lifecycle_as_of(warehouse.spark, awkward_dir)
    fact_table.replace(snapshot_df.where("order_id < 'o8'"))
    initial_folders = fact_table.folders()
    closed_folders = [
        folder for folder in initial_folders if not folder.endswith("open")
    ]
    with stopped_before_publishing("fact_order_lifecycle"), pytest.raises(Stop):
        updates.update_order_fact(warehouse)
    assert warehouse.table("fact_order_lifecycle").folders() == initial_folders

    for condition in ("order_id < 'o5'", "order_id >= 'o3'"):
        incremental.merge_orders(
            fact_table, warehouse.stage_orders.where(condition), warehouse.order_fact_of
        )
    closed_orders = {
        row["order_id"]: row
        for row in run_sql_definition("order_lifecycle_as_of", awkward_dir).to_pylist()
        if row["order_id"] < "o8" and row["delivered_date_key"]
    }
    full_build_rows = run_sql_definition(
        "fact_order_lifecycle", awkward_dir
    ).to_pylist()
    assert any(row["is_masked"] for row in closed_orders.values())
    assert_same_rows(
        fact_table.read(),
        [closed_orders.get(row["order_id"], row).values() for row in full_build_rows],
    )
    assert set(closed_folders) < set(fact_table.folders())


@pytest.mark.parametrize(
    ("job", "full_build", "second_actions"),
    [
        (queries.order_fact_merge, "fact_order_lifecycle", {"updated", "kept"}),
        (queries.attempt_fact_incremental, "fact_delivery_attempts", {"kept"}),
    ],
)
def test_first_run_is_full_build_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, full_build, second_actions
):
    for expected_actions in ({"inserted"}, second_actions):
        rows = collect_rows(job(spark, awkward_dir, tmp_path))
        assert {row[-1] for row in rows} == expected_actions
        assert_same_rows(
            [row[:-1] for row in rows], run_sql_definition(full_build, awkward_dir)
        )
    assert len(list((tmp_path / "marts" / full_build / "data").iterdir())) == 1


def test_small_order_batch_uses_semi_join_prefilters_and_matches_full_build(
    spark, awkward_dir, tmp_path
):
    file_count = 8 * PREFILTER_SIZE_RATIO
    for name, rows in awkward.generate_tables().items():
        append_files(
            tmp_path, name, *(rows[index::file_count] for index in range(file_count))
        )
    models = Models(spark, tmp_path)
    batch_df = materialize(
        models.stage_orders.where("order_id < 'o12'").coalesce(1), "few"
    )
    fact_df = models.order_fact_of(batch_df)
    assert get_physical_plan(fact_df).count("LeftSemi") >= 3
    full_build_rows = collect_rows(
        run_sql_definition("fact_order_lifecycle", awkward_dir)
    )
    assert_same_rows(
        fact_df,
        [(order_id, *rest) for order_id, *rest in full_build_rows if order_id < "o12"],
    )


def test_attempt_merge_handles_out_of_order_batches_and_is_idempotent(
    warehouse, awkward_dir
):
    warehouse.keep("zone_centroids", "driver_versions", "stage_weather")
    fact_table = warehouse.table("fact_delivery_attempts")

    def merge_batch(condition: str):
        attempts_df = warehouse.stage_attempts.where(condition)
        return incremental.merge_attempts(
            fact_table, attempts_df, warehouse.attempt_fact_of
        )

    merge_batch("attempt_number = 2")
    merge_batch("year(attempt_timestamp) < 2018")
    merge_batch("true")
    folders = fact_table.folders()
    assert collect_rows(merge_batch("true")) == []
    assert fact_table.folders() == folders
    assert_same_rows(
        fact_table.read(), run_sql_definition("fact_delivery_attempts", awkward_dir)
    )
