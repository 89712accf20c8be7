"""Data quality checks for daily weather rows, applied before and after landing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doorstep.domain import WEATHER_PROVIDER, ZONE_ID_LENGTH
from doorstep.functions.sql import literal, aliased_columns, unpivot
from doorstep.sources.raw import require_columns
from doorstep.staging.weather import ZONE_DAY

# Check name -> failure condition. Null readings pass.
ROW_CHECKS = {
    "temp_avg_range": "temp_avg_c NOT BETWEEN -10 AND 50",
    "temp_min_range": "temp_min_c NOT BETWEEN -15 AND 45",
    "temp_max_range": "temp_max_c NOT BETWEEN -10 AND 55",
    "precipitation_range": "precipitation_mm < 0",
    "zone_id_length": f"length(zone_id) <> {ZONE_ID_LENGTH}",
    "provider": f"provider IS DISTINCT FROM {literal(WEATHER_PROVIDER)}",
    "not_null": "zone_id IS NULL OR weather_date IS NULL",
}


def find_landed_failures(landed: DataFrame) -> DataFrame:
    """Count the ``failing_rows`` in the landed weather per zone-day and check."""
    require_columns(landed, "weather_daily")
    return _count_failures(landed, ZONE_DAY)


def find_run_failures(daily_weather: DataFrame) -> DataFrame:
    """Count ``failing_rows`` per fetch run, zone-day and check; uniqueness is checked per run."""
    return _count_failures(daily_weather, ["fetch_run_id", *ZONE_DAY])


def _count_failures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = {name: f"count_if({condition})" for name, condition in ROW_CHECKS.items()}
    counts["duplicate"] = "IF(count(*) > 1, count(*), 0)"
    failures = (
        df.groupBy(*keys)
        .agg(*aliased_columns(**counts))
        .where(f"{' + '.join(counts)} > 0")
    )
    unpivoted = failures.selectExpr(
        *keys,
        f"{unpivot({name: name for name in counts})} AS (check_name, failing_rows)",
    )
    return unpivoted.where("failing_rows > 0")
