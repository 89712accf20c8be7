"""Approximate reports must stay within their stated error bounds."""

import math
from collections import defaultdict

import pyarrow.parquet as pq

from doorstep.reports import attempts, queries
from tests.support import run_sql_definition, collect_rows


def assert_near_rank(estimate, values: list, quantile: float) -> None:
    values = sorted(value for value in values if value is not None)
    if not values:
        assert estimate is None
        return
    min_rank = max(math.floor((quantile - 0.01) * len(values)), 1)
    max_rank = min(math.ceil((quantile + 0.01) * len(values)) + 1, len(values))
    assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def test_weather_thresholds(spark, awkward_dir, sample_dir):
    for data_dir in (awkward_dir, sample_dir):
        days_by_zone = defaultdict(list)
        for day in run_sql_definition("stage_weather", data_dir).to_pylist():
            days_by_zone[day["zone_id"]].append(day)
        actual = queries.approx_weather_thresholds(spark, data_dir).collect()
        assert {row.zone_id: row.n_observations for row in actual} == {
            z: len(days_by_zone[z]) for z in days_by_zone
        }
        for row in actual:
            for prefix, column in (
                ("temp", "temp_avg_c"),
                ("rain", "precipitation_mm"),
            ):
                values = [day[column] for day in days_by_zone[row.zone_id]]
                assert_near_rank(row[f"{prefix}_p90"], values, 0.90)
                assert_near_rank(row[f"{prefix}_p95"], values, 0.95)


def test_lead_time_percentiles(spark, awkward_dir):
    order_zones = run_sql_definition("order_zones", awkward_dir).to_pylist()
    state_by_order = {
        order["order_id"]: order["dominant_state"]
        for order in order_zones
        if order["zone_id"]
    }
    groups = defaultdict(list)
    for order in run_sql_definition("order_outcomes", awkward_dir).to_pylist():
        if order["order_id"] in state_by_order and order["delivered_at"]:
            key = state_by_order[order["order_id"]], f"{order['purchased_at']:%Y-%m}"
            groups[key].append(order["fulfillment_days"])
    actual = collect_rows(queries.approx_lead_time_percentiles(spark, awkward_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for state, month, _, *estimates in actual:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.95), strict=True):
            assert_near_rank(estimate, groups[state, month], quantile)


def test_distinct_counts_are_exact_for_small_groups_and_include_empty_ids(
    spark, awkward_dir
):
    groups = defaultdict(list)
    for row in pq.read_table(f"{awkward_dir}/delivery_attempts.parquet").to_pylist():
        groups[row["zone_id"], f"{row['attempt_timestamp']:%Y-%m}"].append(row)

    def count_distinct(rows: list[dict], column: str) -> int:
        return len({row[column] for row in rows} - {None})

    assert set(collect_rows(queries.approx_zone_month_reach(spark, awkward_dir))) == {
        (
            *key,
            len(rows),
            count_distinct(rows, "order_id"),
            count_distinct(rows, "driver_id"),
        )
        for key, rows in groups.items()
    }


def test_distinct_counts_are_within_five_percent_for_large_groups(spark):
    attempts_df = spark.range(400_000).selectExpr(
        "string(id % 5) AS zone_id",
        "TIMESTAMP_NTZ '2018-01-01' AS attempt_timestamp",
        "string(id) AS order_id",
        "string(id % 10000) AS driver_id",
    )
    for *_, order_count, driver_count in collect_rows(
        attempts.approx_zone_month_distinct_counts(attempts_df)
    ):
        assert abs(order_count / 80_000 - 1) < 0.05
        assert abs(driver_count / 2_000 - 1) < 0.05
