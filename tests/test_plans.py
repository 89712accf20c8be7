"""Test the physical plan properties that jobs need to scale to large clusters."""

import re
from collections import Counter

import pytest

from doorstep import catalog
from doorstep.marts.drivers import build_daily_fact
from doorstep.plans.warehouse import FACT_DATES, open_models
from doorstep.settings import DateRange
from tests.support import assert_same_rows, configured, get_physical_plan, collect_rows

JOBS = catalog.get_entry_points()
REPORTS = [
    name for name, job in JOBS.items() if job.__module__ == "doorstep.reports.queries"
]
UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.debug.maxToStringFields": "200",
}


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_job_plan(name: str, data_dir: str = sample_dir) -> str:
        with configured(
            spark,
            UNTRUNCATED_PLAN_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"},
        ):
            return get_physical_plan(JOBS[name](spark, data_dir))

    return get_job_plan


@pytest.mark.parametrize(
    "name", [*REPORTS, "order_lifecycle_as_of", "driver_locality_mix"]
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [
        node for node in ("CartesianProduct", "NestedLoop", "Python") if node in plan
    ]


def test_kpi_summary_scans_only_orders_with_date_filter_pushdown(plan_of):
    (scan,) = (
        line for line in plan_of("order_kpi_summary").splitlines() if "FileScan" in line
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in scan
    assert "customer_id" not in scan


def test_driver_drilldown_pushes_down_driver_filter(plan_of):
    scans = [
        line for line in plan_of("driver_drilldown").splitlines() if "FileScan" in line
    ]
    driver_scans = [scan for scan in scans if "driver_id" in scan]
    assert driver_scans and all(
        "EqualTo(driver_id,DRV0126)" in scan for scan in driver_scans
    )


def test_growing_tables_have_no_forced_broadcast(plan_of):
    assert "Broadcast" not in plan_of("order_lifecycle_as_of")


def test_daily_fact_spans_multiple_partitions_despite_small_dimension(
    spark, warehouse_dir
):
    models = open_models(spark, warehouse_dir)
    small_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k"
    }
    with configured(spark, small_partitions_conf):
        daily_df = build_daily_fact(
            models.stage_attempts, models.dim_driver, models.settings.calendar
        )
        partition_sizes = Counter(
            collect_rows(daily_df.selectExpr("spark_partition_id()"))
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


@pytest.mark.parametrize("name", ["zone_breach_hotspots", "zone_profile"])
def test_zones_and_zip_map_reuse_exchange(spark, sample_dir, name):
    report_df = JOBS[name](spark, sample_dir)
    report_df.collect()
    final_plan = get_physical_plan(report_df).rpartition("== Initial Plan ==")[0]
    assert "ReusedExchange [cell" in final_plan


def test_zone_radius_applies_partial_group_limit_before_shuffle(plan_of):
    assert "2, Partial" in plan_of("zone_radius")


@pytest.mark.parametrize("name", ["weather_response_days", "weather_fetch_metrics"])
def test_response_json_is_validated_once_and_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 2


@pytest.mark.parametrize("name", FACT_DATES)
def test_fact_table_partitions_are_pruned_by_date(spark, warehouse_dir, name):
    models = open_models(spark, warehouse_dir)
    date_range = DateRange.parse("2018-02-10/2018-04-01")
    fact_df = models.fact_within(name, date_range)
    assert "PartitionFilters: [" in get_physical_plan(fact_df)
    assert "PartitionFilters: []" not in get_physical_plan(fact_df)
    assert_same_rows(fact_df, models[name].where(date_range.contains(FACT_DATES[name])))


def test_attempts_are_aggregated_by_day_before_weather_join(plan_of):
    plan = plan_of("failures_by_weather_and_state")
    assert re.search(
        r"SortMergeJoin.*HashAggregate\(keys=\[zone_id#\d+, _grouping", plan, re.S
    )
    assert "driver_id" not in plan and "hashpartitioning(zone_id" in plan


def test_weather_drilldown_pushes_down_zone_filter(plan_of):
    scans = [
        line
        for line in plan_of("zone_weather_drilldown").splitlines()
        if "FileScan" in line
    ]
    assert scans and all("EqualTo(zone_id,g16_" in scan for scan in scans)


def test_warehouse_reports_do_not_read_raw_tables(spark, warehouse_dir):
    files = JOBS["weather_delivery_impact"](spark, warehouse_dir).inputFiles()
    assert files and all(warehouse_dir in file for file in files)
