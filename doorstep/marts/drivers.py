"""Driver history (SCD Type 2), the driver dimension built from it, and the daily driver fact.

Changes are first detected per driver and minute, so even a heavily skewed driver-day is spread
across tasks. The per-driver window then processes at most two rows per minute.
"""

from datetime import date

from pyspark.sql import DataFrame

from doorstep.functions.dates import clip_date_range, each_day
from doorstep.functions.keys import date_key, surrogate_key
from doorstep.functions.sql import literal, aliased_columns
from doorstep.marts.attempts import ATTEMPT_COUNTS, ATTEMPT_DATE, with_driver_version
from doorstep.operators.frames import tasks_for, union_all
from doorstep.operators.joins import lookup_join
from doorstep.settings import DateRange
from doorstep.zones.grid import with_zone

ATTRIBUTES = (
    "driver_name",
    "vehicle_type",
    "home_zone_id",
    "hire_date",
    "driver_status",
)
# Only a change in one of these opens a new version.
TRACKED_ATTRIBUTES = ("driver_status", "vehicle_type", "home_zone_id")
END_OF_TIME = date(9999, 12, 31)

_VERSION_WINDOW = "OVER (PARTITION BY driver_id ORDER BY valid_from)"
_DAY_COUNTS = ATTEMPT_COUNTS | {"zones_covered": "count(DISTINCT zone_id)"}


def history(rosters: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Build SCD Type 2 history from any number of staged roster snapshots in one pass.

    Args:
        open_versions: The open versions of an existing history. They are included in the result
            and closed if a roster changes them. Roster rows that aren't newer are ignored.
    """
    snapshots = rosters.selectExpr(
        "driver_id", "snapshot_at AS valid_from", *ATTRIBUTES
    )
    if open_versions is not None:
        version_starts = open_versions.selectExpr("driver_id", "valid_from AS since")
        newer_snapshots = lookup_join(
            snapshots,
            version_starts,
            "driver_id",
            where="valid_from <= since",
            how="left_anti",
        )
        snapshots = newer_snapshots.unionByName(open_versions.drop("valid_to"))
    changes = _detect_changes_per_minute(snapshots)
    is_resolved = "before IS NOT NULL AND valid_to IS NOT NULL"
    version_dfs = [
        changes.where(is_resolved),
        _link_minute_boundaries(changes.where(f"NOT ({is_resolved})")),
    ]
    return union_all(version_dfs).selectExpr(
        "driver_id", "valid_from", "valid_to", *ATTRIBUTES
    )


def build_versions(driver_history: DataFrame) -> DataFrame:
    """Build numbered driver versions with non-overlapping date ranges.

    A version ends the day before the next one starts, and only the latest version of each day is
    kept, so a lookup by date matches at most one. The first version is backdated to the hire date,
    since drivers work before they first appear in a roster.
    """
    end_of_day = driver_history.where(
        "valid_to IS NULL OR date(valid_to) > date(valid_from)"
    )
    numbered = end_of_day.selectExpr(
        "*", f"row_number() {_VERSION_WINDOW} AS version_number"
    )
    return numbered.selectExpr(
        "driver_id",
        "version_number",
        f"{surrogate_key('driver_id', 'version_number')} AS driver_key",
        *ATTRIBUTES,
        "IF(version_number = 1, hire_date, date(valid_from)) AS row_effective_date",
        f"coalesce(date_sub(date(valid_to), 1), {literal(END_OF_TIME)}) AS row_end_date",
        "valid_to IS NULL AS is_current",
    )


def build_dimension(driver_versions: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Build the driver dimension by adding the home zone key to each version."""
    joined = with_zone(
        driver_versions, dim_zone, "zone_key AS home_zone_key", on="home_zone_id"
    )
    return joined.selectExpr(
        "driver_id",
        "version_number",
        "driver_key",
        "driver_name",
        "vehicle_type",
        "home_zone_id",
        "home_zone_key",
        "hire_date",
        "driver_status",
        "row_effective_date",
        "row_end_date",
        "is_current",
    )


def days_covered(calendar: DateRange) -> str:
    """Return SQL for the number of calendar days on which a version is effective."""
    start, end = clip_date_range("row_effective_date", "row_end_date", calendar)
    return f"bigint(greatest(datediff({end}, {start}) + 1, 0))"


def build_active_days(
    attempts: DataFrame, driver_versions: DataFrame, calendar: DateRange
) -> DataFrame:
    """Compute the daily fact's counts for active days only, for jobs that don't need idle days."""
    daily_counts = _count_attempts_per_day(attempts, calendar)
    return with_driver_version(
        daily_counts, driver_versions, "version_number", day="day", how="inner"
    )


def build_daily_fact(
    attempts: DataFrame, driver_versions: DataFrame, calendar: DateRange
) -> DataFrame:
    """Build one row per driver version and calendar day it covers, including idle days.

    Most days are idle. Their rows are generated last, from each driver's array of active days
    (bounded by the calendar length), so they are never shuffled. Each version explodes into
    hundreds of rows, so the partition count is based on the output row count.
    """
    (row_count,) = driver_versions.selectExpr(f"sum({days_covered(calendar)})").first()
    num_partitions = tasks_for(driver_versions.sparkSession, row_count or 0)
    activity = (
        _count_attempts_per_day(attempts, calendar)
        .repartition(num_partitions, "driver_id")
        .groupBy("driver_id")
        .agg(
            *aliased_columns(
                diary=f"collect_list(struct(day, {', '.join(_DAY_COUNTS)}))"
            )
        )
    )
    start, end = clip_date_range("row_effective_date", "row_end_date", calendar)
    repartitioned = driver_versions.repartition(num_partitions, "driver_id")
    version_days = repartitioned.join(
        activity.hint("merge"), "driver_id", "left"
    ).selectExpr(
        "driver_id",
        "version_number",
        "driver_key",
        f"{each_day(start, end)} AS days",
        f"""filter(coalesce(diary, array()), entry -> entry.day >= {start} AND entry.day <= {end})
            AS worked""",
    )
    zero_counts = ", ".join(f"0L AS {name}" for name in _DAY_COUNTS)
    idle_days = f"transform(array_except(days, worked.day), day -> struct(day AS day, {zero_counts}))"
    return version_days.selectExpr(
        "*", f"inline(concat(worked, {idle_days}))"
    ).selectExpr(
        "driver_id",
        f"{date_key('day', calendar)} AS date_key",
        "version_number",
        "driver_key",
        *_DAY_COUNTS,
        "try_divide(successful_attempts, total_attempts) AS success_rate",
        "total_attempts > 0 AS is_active_day",
    )


def _detect_changes_per_minute(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per driver and minute, plus rows whose tracked attributes changed.

    ``before`` is null for each minute's first row, and ``valid_to`` for its last retained row.
    """
    minute_window = "OVER (PARTITION BY driver_id, minute ORDER BY valid_from)"
    # Truncating the timestamp would use the session time zone, which may have DST gaps.
    minute_key = "struct(date(valid_from), hour(valid_from), minute(valid_from))"
    tracked_struct = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
    return (
        snapshots.selectExpr(
            "*", f"{minute_key} AS minute", f"{tracked_struct} AS tracked"
        )
        .selectExpr("*", f"lag(tracked) {minute_window} AS before")
        .where("before IS DISTINCT FROM tracked")
        .selectExpr("*", f"lead(valid_from) {minute_window} AS valid_to")
    )


def _link_minute_boundaries(boundary_rows: DataFrame) -> DataFrame:
    """Keep the minute-boundary rows that start a version, resolving ``valid_to`` across minutes."""
    starts_version = (
        f"coalesce(before, lag(tracked) {_VERSION_WINDOW}) IS DISTINCT FROM tracked"
    )
    # If a minute's first row is unchanged, its valid_to still marks that minute's first change.
    next_change = """
        min(IF(opens, valid_from, valid_to)) OVER (
            PARTITION BY driver_id ORDER BY valid_from DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        boundary_rows.selectExpr("*", f"{starts_version} AS opens")
        .selectExpr(
            "* EXCEPT (valid_to)", f"coalesce(valid_to, {next_change}) AS valid_to"
        )
        .where("opens")
    )


def _count_attempts_per_day(attempts: DataFrame, calendar: DateRange) -> DataFrame:
    filtered = attempts.where(
        f"driver_id IS NOT NULL AND {calendar.contains('attempt_timestamp')}"
    )
    return filtered.groupBy("driver_id", *aliased_columns(day=ATTEMPT_DATE)).agg(
        *aliased_columns(**_DAY_COUNTS)
    )
