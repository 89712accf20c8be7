"""End-to-end warehouse build tests: persisted output, failure recovery, reruns and settings."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from doorstep.errors import DataQualityError
from doorstep.ingestion.queries import weather_fetch_plan
from doorstep.operators.frames import literal_dataframe
from doorstep.plans import queries
from doorstep.plans.warehouse import (
    LAYERS,
    MART_KEYS,
    Warehouse,
    open_for_update,
    open_models,
)
from doorstep.quality import model_tests
from doorstep.quality.declarations import FEED_TESTS, STAGING_TESTS, STAR_SCHEMA_TESTS
from doorstep.quality.queries import star_schema_integrity
from doorstep.quality.suite import BUILD_CHECKS
from doorstep.reports.queries import monthly_order_trend
from doorstep.settings import DateRange
from doorstep.sources.raw import SCHEMAS
from tests import awkward, export_model
from tests.support import (
    Stop,
    assert_same_rows,
    at,
    run_sql_definition,
    collect_rows,
    stopped_before_publishing,
    write_tables,
)


@pytest.fixture(scope="module")
def warehouse(spark, warehouse_dir):
    return open_models(spark, warehouse_dir)


@pytest.mark.parametrize(
    "name",
    [
        name
        for names in LAYERS.values()
        for name in names
        if name != "dim_failed_reason"
    ],
)
def test_stored_models_match_sql_definitions(warehouse, sample_dir, name):
    expected = run_sql_definition(name, sample_dir)
    stored_df = warehouse.table(name).read()
    common_columns = [
        column for column in expected.column_names if column in stored_df.columns
    ]
    assert name not in MART_KEYS or stored_df.columns == expected.column_names
    assert_same_rows(
        stored_df.selectExpr(*common_columns), expected.select(common_columns)
    )


@pytest.mark.parametrize("name", BUILD_CHECKS)
def test_build_persists_check_results(warehouse, sample_dir, name):
    if name == "star_schema_integrity":
        expected = [
            (test.kind, test.model, test.column, 0, "pass")
            for test in STAR_SCHEMA_TESTS
        ]
    else:
        expected = (
            []
            if name == "dim_driver_overlaps"
            else run_sql_definition(name, sample_dir)
        )
    assert_same_rows(warehouse.check_results(name).read(), expected)


def test_fact_tables_have_referential_integrity(spark, warehouse_dir):
    report_df = star_schema_integrity(spark, warehouse_dir)
    assert set(collect_rows(report_df.select("failures", "test_status"))) == {
        (0, "pass")
    }


def test_each_star_schema_test_detects_injected_violation(warehouse):
    invalid_values = {
        model_tests.NotNull: None,
        model_tests.Relationship: -1,
        model_tests.AcceptedValues: -1,
        model_tests.InRange: -1,
        model_tests.Expression: -1,
    }
    corrupted_marts = {}
    for name in MART_KEYS:
        mart_df, mart_tests = warehouse[name], [
            test for test in STAR_SCHEMA_TESTS if test.model == name
        ]
        valid_row = (
            mart_df.where(" AND ".join(test.where for test in mart_tests))
            .first()
            .asDict()
        )
        overrides = [
            {test.column: invalid_values.get(type(test), valid_row[test.column])}
            for test in mart_tests
        ]
        schema = ", ".join(" ".join(column) for column in mart_df.dtypes)
        rows = [
            valid_row | {"total_price": 0, "total_freight": 0} | override
            for override in overrides
        ]
        corrupted_marts[name] = mart_df.union(
            literal_dataframe(warehouse.spark, rows, schema)
        )
    report = collect_rows(model_tests.report(STAR_SCHEMA_TESTS, corrupted_marts))
    assert [status for *_, status in report] == ["error"] * len(STAR_SCHEMA_TESTS)


def test_zip_seed_read_deduplicates_rows_and_rejects_conflicts(warehouse, tmp_path):
    def round_trip(zip_map_df):
        edited_warehouse = Warehouse(warehouse.spark, warehouse.data_dir, tmp_path)
        edited_warehouse.table("zone_centroids").replace(warehouse.zone_centroids)
        edited_warehouse.table("zip_zone_map").replace(zip_map_df)
        return open_for_update(
            warehouse.spark, warehouse.data_dir, tmp_path
        ).zip_zone_map

    valid_df = warehouse.zip_zone_map
    assert_same_rows(round_trip(valid_df.union(valid_df)), valid_df)
    with pytest.raises(DataQualityError, match="1 zip"):
        round_trip(
            valid_df.union(valid_df.limit(1).withColumn("zone_id", lit("elsewhere")))
        )


def test_refresh_loads_backfilled_weather_and_late_arriving_rosters(spark, tmp_path):
    tables = awkward.generate_tables()
    target_dir = str(tmp_path / "target")
    del tables["weather_daily"]
    initial_tables = tables | {"driver_rosters": tables["driver_rosters"][::2]}
    queries.warehouse_refresh(
        spark, write_tables(tmp_path / "early", **initial_tables), target_dir
    )

    zones = awkward.ZONE_IDS[:2]
    days = awkward.HIGH_VOLUME_DATES
    body = json.dumps([awkward.make_daily_weather_entry(list(map(str, days)))] * 2)
    tables["weather_responses"] = [(1, 1, "daily", zones, 200, body, at("2018-11-01"))]
    data_dir = write_tables(tmp_path / "late", **tables)
    pending_count = weather_fetch_plan(
        spark, data_dir, weather_landing=target_dir
    ).count()
    backfilled_df = queries.weather_backfill(spark, data_dir, target_dir).where(
        "fetch_state = 'fetched'"
    )
    assert_same_rows(
        backfilled_df.select("zone_id", "days_after"),
        [(zone, len(days)) for zone in zones],
    )
    assert (
        weather_fetch_plan(spark, data_dir, weather_landing=target_dir).count()
        == pending_count - 2
    )

    tables_without_points = {
        name: rows for name, rows in tables.items() if name != "geo_points"
    }
    latest_dir = write_tables(tmp_path / "latest", **tables_without_points)
    summary_df = queries.warehouse_refresh(spark, latest_dir, target_dir)
    summary = {row[0]: row[1:] for row in collect_rows(summary_df)}
    weather_rows = [
        (zone, day, *[20.5] * 4, "archive", None) for zone in zones for day in days
    ]
    full_data_dir = write_tables(tmp_path, **tables, weather_daily=weather_rows)
    models = open_models(spark, target_dir)
    for name in (
        "fact_delivery_attempts",
        "dim_driver",
        "dim_weather",
        "fact_driver_daily",
    ):
        assert_same_rows(models[name], run_sql_definition(name, full_data_dir))
    attempts = run_sql_definition("fact_delivery_attempts", full_data_dir)
    weather_keys, driver_keys = (
        attempts[key].drop_null() for key in ("weather_key", "driver_key")
    )
    expected_counts = (
        len(attempts),
        len(attempts),
        len(weather_keys),
        len(driver_keys),
    )
    assert all(expected_counts) and summary["fact_delivery_attempts"] == expected_counts
    assert summary["fact_order_lifecycle"][2:] == (0, None)
    referenced_keys_df = models.dim_weather_for_bi.select("weather_key")
    assert_same_rows(
        referenced_keys_df, [(key,) for key in weather_keys.unique().to_pylist()]
    )


def test_schema_report_describes_stored_marts(spark, warehouse_dir):
    report_rows = collect_rows(queries.mart_schema_report(spark, warehouse_dir))
    report = {name: rest for name, *rest in report_rows}
    assert set(report) == set(MART_KEYS)
    expected_schema = (
        "failed_reason_id (string), category (string), failed_reason_key (string)"
    )
    assert report["dim_failed_reason"] == [3, expected_schema]
    assert "total_price (decimal(18,2))" in report["fact_order_lifecycle"][1]


def test_staging_and_marts_are_registered_as_views(spark, warehouse):
    warehouse.create_views()
    unmatched_query = (
        "SELECT * FROM stage_orders ANTI JOIN fact_order_lifecycle USING (order_id)"
    )
    assert spark.sql(unmatched_query).isEmpty()


def test_rerun_completes_interrupted_build_with_custom_settings(
    spark, awkward_dir, tmp_path
):
    settings = {
        "calendar": DateRange(date(2018, 5, 1), date(2018, 6, 30)),
        "clean_window": DateRange(date(2018, 6, 1), date(2018, 6, 10)),
    }
    target_dir = str(tmp_path)
    with stopped_before_publishing("fact_driver_daily"), pytest.raises(Stop):
        queries.warehouse_build(spark, awkward_dir, target_dir, **settings)
    summary_df = queries.warehouse_build(
        spark, awkward_dir, target_dir, merge_facts=True, **settings
    )

    expected = {
        name: count
        for name, count, _ in collect_rows(
            run_sql_definition("warehouse_build", awkward_dir)
        )
    }
    date_keys = run_sql_definition("fact_driver_daily", awkward_dir)[
        "date_key"
    ].to_pylist()
    expected["fact_driver_daily"] = sum(
        20180501 <= key <= 20180630 for key in date_keys
    )
    expected["dim_date"] = 61
    assert_same_rows(
        summary_df, [(name, count, count) for name, count in expected.items()]
    )
    assert [
        month for month, *_ in collect_rows(monthly_order_trend(spark, target_dir))
    ] == ["2018-06"]


def test_empty_sources_produce_empty_marts(spark, tmp_path):
    data_dir = write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))
    expected_counts = dict.fromkeys(MART_KEYS, 0) | {
        "dim_date": 1096,
        "dim_failed_reason": 9,
    }
    summary_df = queries.warehouse_build(spark, data_dir)
    assert_same_rows(
        summary_df, [(name, count, count) for name, count in expected_counts.items()]
    )


def test_builds_warehouse_from_ingested_exports(spark, awkward_dir, tmp_path):
    target_dir = str(tmp_path)
    summary = collect_rows(queries.exports_to_marts(spark, awkward_dir, target_dir))
    counts = {name: rest for _, name, *rest in summary}
    models = open_models(spark, target_dir)
    landed_rows = export_model.compute_expected_results(awkward_dir).landed

    sorted_orders = sorted(landed_rows["orders"], key=lambda order: order[0])
    latest_orders = {
        order_id: (order_id, *rest) for _, order_id, *rest in sorted_orders
    }
    assert len(latest_orders) < len(sorted_orders)
    assert_same_rows(models.stage_orders, latest_orders.values())
    assert models.fact_order_lifecycle.count() == len(latest_orders)
    items_per_drop = Counter(
        (order_id, drop) for drop, order_id, *_ in landed_rows["order_items"]
    )
    item_counts = {
        order_id: count for (order_id, _), count in sorted(items_per_drop.items())
    }
    assert_same_rows(
        models.order_item_totals.select("order_id", "item_count"), item_counts.items()
    )
    ingestion_jobs = {
        "dim_driver": "ingest_driver_roster",
        "fact_delivery_attempts": "ingest_delivery_attempts",
    }
    for name, job in ingestion_jobs.items():
        assert counts[name][0] == sum(
            run_sql_definition(job, awkward_dir)["is_accepted"].to_pylist()
        )
    assert len(summary) == 22
    for feed in (
        "order_items",
        "payments",
        "reviews",
        "products",
        "sellers",
        "categories",
    ):
        assert counts[feed] == [len(landed_rows[feed]), None, None]
    weather_tables = (
        run_sql_definition(name, awkward_dir)
        for name in ("stage_weather", "ingest_weather_runs")
    )
    zone_days = {
        key
        for table in weather_tables
        for key in collect_rows(table.select(["zone_id", "weather_date"]))
    }
    assert counts["weather_daily"][0] == counts["dim_weather"][2] == len(zone_days)
    assert spark.table("stage_payments").count() == len(landed_rows["payments"])
    report_df = models.check_results("staging_test_report").read()
    assert report_df.count() == len(STAGING_TESTS + FEED_TESTS)
