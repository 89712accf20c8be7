"""Each job with a SQL definition must match that definition's rows, column names and types."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from doorstep import catalog
from tests.support import assert_same_rows, run_sql_definition

JOBS = catalog.get_entry_points()
JOBS_WITH_SQL_DEFINITIONS = [name for name in JOBS if name in catalog.find_sql_files()]
WAREHOUSE_SOURCE_JOBS = [
    name for name in JOBS_WITH_SQL_DEFINITIONS if "source" in JOBS[name].__annotations__
]

CASES = [
    *((name, "awkward_dir", "awkward_dir") for name in JOBS_WITH_SQL_DEFINITIONS),
    *((name, "warehouse_dir", "sample_dir") for name in WAREHOUSE_SOURCE_JOBS),
]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since each uses only one core on inputs this small."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    source_dirs = {
        source: request.getfixturevalue(source) for _, source in selected_cases
    }

    def run_job(name: str, source: str):
        return JOBS[name](spark, source_dirs[source]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "source", "raw_tables"), CASES)
def test_job_matches_sql_definition(request, results, name, source, raw_tables):
    expected = run_sql_definition(name, request.getfixturevalue(raw_tables))
    actual = results[name, source].result()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("source", ["sample_dir", "warehouse_dir"])
def test_drilldown_for_worst_zone_matches_default(request, spark, sample_dir, source):
    expected = run_sql_definition("zone_weather_drilldown", sample_dir)
    zone_label = expected["zone_label"][0].as_py()
    source_dir = request.getfixturevalue(source)
    assert_same_rows(
        JOBS["zone_weather_drilldown"](spark, source_dir, zone_label), expected
    )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("monthly_order_trend", "order_month", False),
        ("driver_hiring_trend", "hire_month", False),
        ("driver_drilldown", "attempt_date", True),
        ("zone_weather_drilldown", "severity_rank", False),
        ("zone_temperature_pivot", "weather_date", False),
    ],
)
def test_ordered_reports_are_sorted_by_expected_column(
    spark, warehouse_dir, name, column, descending
):
    values = [row[column] for row in JOBS[name](spark, warehouse_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_sql_definition_names_are_unique():
    sql_files = catalog.find_sql_files()
    package_dir = next(iter(sql_files.values())).parents[2]
    assert len(sql_files) == len(list(package_dir.rglob("*.sql")))
