"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from doorstep.sources.raw import stream_table
from doorstep.sources.tables import Table
from doorstep.staging import shop
from doorstep.streaming import queries, weather
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    run_sql_definition,
    append_files,
    make_dataframe,
    collect_rows,
    stopped_before_publishing,
    write_tables,
)

TABLES = awkward.generate_tables()


@pytest.mark.parametrize(
    ("job", "source", "written_last"),
    [
        (queries.stream_weather_responses, "weather_responses", "rejected"),
        (queries.stream_weather_dedupe, "weather_daily", "zone_days"),
        (queries.stream_driver_daily_attempts, "delivery_attempts", "counts"),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, tmp_path, job, source, written_last
):
    rows = TABLES[source]
    target_dir = str(tmp_path / "target")
    data_dir = append_files(tmp_path, source, rows[0::3])
    assert_same_rows(
        job(spark, data_dir, target_dir), run_sql_definition(job.__name__, data_dir)
    )

    append_files(tmp_path, source, rows[1::3], rows[2::3])
    with stopped_before_publishing(written_last), pytest.raises(
        StreamingQueryException
    ):
        job(spark, data_dir, target_dir, files_per_batch=1)
    result_df = job(spark, data_dir, target_dir, files_per_batch=1)
    assert_same_rows(result_df, run_sql_definition(job.__name__, data_dir))
    assert job(spark, data_dir, target_dir).inputFiles() == result_df.inputFiles()


def test_single_zone_batch_rewrites_only_one_weather_file(spark, tmp_path):
    row = TABLES["weather_daily"][0]
    target_dir = str(tmp_path / "target")
    initial_load = [row._replace(zone_id=f"z{n}") for n in range(200)]
    data_dir = append_files(tmp_path, "weather_daily", initial_load)
    files_before = set(
        queries.stream_weather_dedupe(spark, data_dir, target_dir).inputFiles()
    )
    append_files(
        tmp_path,
        "weather_daily",
        [row._replace(zone_id="z7", loaded_at=at("2030-01-01"))],
    )
    files_after = set(
        queries.stream_weather_dedupe(spark, data_dir, target_dir).inputFiles()
    )
    assert len(files_before) > 50 and len(files_before - files_after) == 1


def test_running_stream_processes_new_files(spark, tmp_path):
    rows = TABLES["weather_daily"]
    data_dir = append_files(tmp_path, "weather_daily", rows[::2])
    target_table = Table(spark, f"{tmp_path}/current")
    stream_df = stream_table(spark, data_dir, "weather_daily", files_per_batch=1)
    query = weather.upsert_latest_loads(
        stream_df, target_table, f"{tmp_path}/checkpoint", every="1 second"
    )
    try:
        query.processAllAvailable()
        append_files(tmp_path, "weather_daily", rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(target_table.read(), run_sql_definition("stage_weather", data_dir))


def test_failed_responses_are_quarantined_with_rejection_reason(
    spark, awkward_dir, tmp_path
):
    queries.stream_weather_responses(spark, awkward_dir, str(tmp_path))
    rejected_df = Table(spark, f"{tmp_path}/streams/weather_responses/rejected").read()
    audit_rows = collect_rows(run_sql_definition("weather_response_audit", awkward_dir))
    expected = [
        (response_id, verdict)
        for response_id, verdict, *_ in audit_rows
        if verdict != "ok"
    ]
    assert_same_rows(rejected_df.select("response_id", "verdict"), expected)


def test_order_merge_applies_updates_without_reopening_closed_orders(
    spark, awkward_dir, tmp_path
):
    final_orders = TABLES["shop_orders"]
    initial_state = {"order_status": "created", "order_delivered_customer_date": None}
    created_orders = [order._replace(**initial_state) for order in final_orders]
    static_tables = {
        name: rows for name, rows in TABLES.items() if name != "shop_orders"
    }
    data_dir = write_tables(tmp_path, **static_tables)
    target_dir = str(tmp_path / "target")
    append_files(tmp_path, "shop_orders", created_orders[::3], created_orders[1::3])
    queries.stream_order_fact_merge(spark, data_dir, target_dir, files_per_batch=1)
    append_files(tmp_path, "shop_orders", final_orders, final_orders[::3])
    queries.stream_order_fact_merge(spark, data_dir, target_dir)
    stale_orders = [
        order._replace(**initial_state)
        for order in final_orders
        if order.order_status == "canceled"
    ]
    append_files(tmp_path, "shop_orders", stale_orders)
    result_df = queries.stream_order_fact_merge(spark, data_dir, target_dir)
    assert_same_rows(result_df, run_sql_definition("fact_order_lifecycle", awkward_dir))


def test_order_deduplication_keeps_latest_lifecycle_stage(spark):
    day1, day2 = at("2018-01-01"), at("2018-01-02")
    records = [
        ("delivered", "c", "shipped", day1, day1, day1, None, day2),
        ("delivered", "c", "delivered", day1, day1, day1, day2, day2),
        ("canceled", "c", "canceled", day1, day1, None, None, day2),
        ("canceled", "c", "shipped", day1, day1, day1, None, day2),
    ]
    staged_df = shop.latest_orders(make_dataframe(spark, records, "shop_orders"))
    expected = [("delivered", "delivered"), ("canceled", "canceled")]
    assert_same_rows(staged_df.select("order_id", "order_status"), expected)
