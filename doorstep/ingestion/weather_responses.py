"""Validate raw weather API responses and flatten them into rows.

A response body has one entry per requested zone, in request order. Each entry holds parallel arrays
under the grain name: the timestamps, and one series per measurement.
"""

from pyspark.sql import DataFrame

from doorstep.domain import WEATHER_READINGS
from doorstep.functions.parsing import (
    split_json_array,
    parse_date,
    parse_minute,
    parse_number,
    parse_json,
)
from doorstep.functions.sql import (
    array_of,
    pushdown_barrier,
    literal,
    aliased_columns,
    is_in,
)

# Output column -> API series name, for each grain.
SERIES = {
    "daily": {
        "temp_avg_c": "temperature_2m_mean",
        "temp_min_c": "temperature_2m_min",
        "temp_max_c": "temperature_2m_max",
        "precipitation_mm": "precipitation_sum",
    },
    "hourly": {"temperature_c": "temperature_2m", "precipitation_mm": "precipitation"},
}
# HTTP status codes for transient errors, where a retry may succeed.
RATE_LIMITED = 429
RETRYABLE_STATUSES = (RATE_LIMITED, 500, 502, 503, 504)
DELIVERY_PEAK_HOUR = 15


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into ``entries`` and add a ``verdict``: ``ok`` or the first failed check."""
    parsed = _with_entries(responses)
    grain_cases = " ".join(
        f"WHEN {literal(grain)} THEN {array_of(names.values())}"
        for grain, names in SERIES.items()
    )
    lengths_match = f"""
        forall(CASE grain {grain_cases} END,
               name -> array_size(entry[grain][name]) = array_size(entry[grain]['time']))"""
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
                 WHEN entries IS NULL THEN 'bad_json'
                 WHEN size(entries) = 0 THEN 'empty'
                 WHEN size(entries) <> size(zone_ids) THEN 'count_mismatch'
                 WHEN exists(entries, entry -> entry[grain] IS NULL) THEN 'missing_key'
                 WHEN forall(entries, entry -> {lengths_match}) THEN 'ok'
                 ELSE 'bad_series' END AS verdict""",
    )


def audit_responses(validated: DataFrame) -> DataFrame:
    """Return each response's verdict, zone and entry counts, and whether it is retryable."""
    return validated.selectExpr(
        "response_id",
        "verdict",
        "size(zone_ids) AS zones_requested",
        "array_size(entries) AS entry_count",
        f"status_code IS NULL OR {is_in('status_code', RETRYABLE_STATUSES)} AS is_retryable",
    )


def days(validated: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten valid daily responses to one row per zone and day, without validating the readings.

    Args:
        extra_exprs: Additional column expressions. They may use the response's ``fetched_at``.
    """
    return _explode_time_series(validated, "daily").selectExpr(
        "response_id",
        "fetch_run_id",
        "zone_id",
        f"{parse_date('time')} AS weather_date",
        *WEATHER_READINGS,
        *extra_exprs,
    )


def aggregate_hourly_to_daily(validated: DataFrame) -> DataFrame:
    """Aggregate valid hourly responses to daily min/max temperature, total and peak-hour rain."""
    hourly = _explode_time_series(validated, "hourly").selectExpr(
        "*", f"{parse_minute('time')} AS moment"
    )
    is_delivery_peak = f"hour(moment) = {DELIVERY_PEAK_HOUR} AND minute(moment) = 0"
    per_day = hourly.where("moment IS NOT NULL").groupBy(
        "response_id", "zone_id", *aliased_columns(weather_date="date(moment)")
    )
    return per_day.agg(
        *aliased_columns(
            hour_count="count(*)",
            temp_max_c="max(temperature_c)",
            temp_min_c="min(temperature_c)",
            precipitation_mm="round(sum(precipitation_mm), 2)",
            precipitation_at_15_mm=f"max(precipitation_mm) FILTER (WHERE {is_delivery_peak})",
        )
    )


def compute_fetch_metrics(validated: DataFrame) -> DataFrame:
    """Count daily-grain responses, requested/successful/failed zones and rows per fetch run."""
    row_count = (
        "aggregate(entries, 0L, (total, entry) -> total + size(entry[grain]['time']))"
    )
    responses = validated.where("grain = 'daily'").selectExpr(
        "fetch_run_id",
        "zone_ids",
        f"status_code = {RATE_LIMITED} AS is_limited",
        "verdict = 'ok' AS is_ok",
        f"IF(verdict = 'ok', {row_count}, 0) AS row_count",
    )
    # Count each response on its first zone only, so one pass yields response and zone metrics.
    requested_zones = responses.selectExpr(
        "*", "posexplode_outer(zone_ids) AS (place, zone_id)"
    )
    is_first_zone = "coalesce(place, 0) = 0"
    per_zone = requested_zones.groupBy("fetch_run_id", "zone_id").agg(
        *aliased_columns(
            responses=f"count_if({is_first_zone})",
            rate_limited=f"count_if({is_first_zone} AND is_limited)",
            raw_rows=f"sum(IF({is_first_zone}, row_count, 0))",
            is_fetched="bool_or(is_ok)",
        )
    )
    return per_zone.groupBy("fetch_run_id").agg(
        *aliased_columns(
            responses="sum(responses)",
            rate_limited="sum(rate_limited)",
            zones_requested="count(zone_id)",
            zones_succeeded="count(zone_id) FILTER (WHERE is_fetched)",
            zones_failed="count(zone_id) FILTER (WHERE NOT is_fetched)",
            raw_rows="sum(raw_rows)",
        )
    )


def _with_entries(responses: DataFrame) -> DataFrame:
    """Parse well-formed bodies into ``entries``, each a map of grain -> series name -> values.

    A nested value with an unexpected JSON type becomes null. The schema-based parser would silently
    treat malformed JSON the same way, so the syntax is validated first.
    """
    names_by_grain = {
        grain: ["time", *series.values()] for grain, series in SERIES.items()
    }
    schema_fields, map_args = [], []
    for grain, series in names_by_grain.items():
        schema_fields.append(
            f"{grain}: struct<{', '.join(f'{name}: array<string>' for name in series)}>"
        )
        series_args = ", ".join(f"'{name}', entry.{grain}.{name}" for name in series)
        map_args.append(
            f"'{grain}', IF(entry.{grain} IS NULL, NULL, map({series_args}))"
        )
    is_object = r"body RLIKE r'\A\s*\{'"
    is_empty_object = r"body RLIKE r'\A\s*\{\s*\}'"
    json_array = (
        f"IF(status_code = 200, IF({is_object}, '[' || body || ']', body), NULL)"
    )
    parsed = parse_json("listed", f"array<struct<{', '.join(schema_fields)}>>")
    entries = f"""
        CASE WHEN members IS NULL OR {is_object} AND members > 1 THEN NULL
             WHEN {is_empty_object} THEN array()
             ELSE coalesce(transform({parsed}, entry -> map({", ".join(map_args)})),
                           array_repeat(NULL, members)) END"""
    element_count = f"array_size({split_json_array('listed')})"
    return (
        responses.selectExpr("*", f"{pushdown_barrier(json_array)} AS listed")
        .selectExpr("*", f"{pushdown_barrier(element_count)} AS members")
        .selectExpr(
            "* EXCEPT (listed, members)", f"{pushdown_barrier(entries)} AS entries"
        )
    )


def _explode_time_series(validated: DataFrame, grain: str) -> DataFrame:
    """Explode the valid responses of the given grain into one row per zone and time step."""
    valid = validated.where(f"grain = {literal(grain)} AND verdict = 'ok'")
    id_cols = ["response_id", "fetch_run_id", "fetched_at"]
    zones = valid.selectExpr(
        *id_cols, "inline(arrays_zip(zone_ids, entries)) AS (zone_id, entry)"
    )
    series = {"time": "time"} | SERIES[grain]
    arrays = ", ".join(
        f"entry[{literal(grain)}][{literal(name)}]" for name in series.values()
    )
    raw_readings = zones.selectExpr(
        *id_cols, "zone_id", f"inline(arrays_zip({arrays})) AS ({', '.join(series)})"
    )
    reading_exprs = [f"{parse_number(column)} AS {column}" for column in SERIES[grain]]
    return raw_readings.selectExpr(*id_cols, "zone_id", "time", *reading_exprs)
