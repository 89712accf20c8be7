"""Propose a driver for each delivery attempt from the nearest pool with an eligible driver.

Attempts are never joined to all their candidates. Drivers in each pool are numbered by hire date,
so those eligible on a given day are exactly the first n. Each attempt only needs that count: its id
is hashed to a position from 1 to n, which is used to look up the driver.
"""

from pyspark.sql import DataFrame

from doorstep.functions.sql import array_of, literal, aliased_columns
from doorstep.marts.attempts import ATTEMPT_DATE, with_driver_version
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import number_rows
from doorstep.zones.grid import with_zone

# Ordered from the nearest pool to no pool. The ``reach`` column is an index into this tuple.
TIERS = ("zone", "state", "global", "none")
_ZONE, _STATE, _GLOBAL, _NONE = range(len(TIERS))
_POOL_KEYS = ("pool", "reach")


def assign_drivers(
    attempts: DataFrame, drivers: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return each attempt's tier, candidate count and a driver chosen by hashing the attempt id."""
    members = _get_pool_members(drivers, zones)
    numbered = number_rows(members, _POOL_KEYS, ["hire_date", "driver_id"])
    driver_lookup = numbered.selectExpr(
        *_POOL_KEYS, "position", "driver_id AS assigned_driver_id"
    )
    position_expr = "pmod(xxhash64(attempt_id), nullif(candidate_count, 0)) + 1"
    attempt_pools = _with_nearest_pool(attempts, members, zones)
    return lookup_join(
        attempt_pools, driver_lookup, *_POOL_KEYS, position=position_expr
    ).selectExpr(
        "attempt_id",
        f"{array_of(TIERS)}[reach] AS tier",
        "candidate_count",
        "assigned_driver_id",
    )


def count_attempts_by_tier(
    attempts: DataFrame,
    drivers: DataFrame,
    driver_versions: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """Count attempts per tier for both proposed and actual driver assignments."""
    proposed = _with_nearest_pool(attempts, _get_pool_members(drivers, zones), zones)
    actual = with_driver_version(attempts, driver_versions, "home_zone_id")
    actual = with_zone(actual, zones, "dominant_state")
    actual = with_zone(actual, zones, "dominant_state AS home_state", on="home_zone_id")
    actual_reach = f"""
        CASE WHEN home_zone_id IS NULL THEN {_NONE}
             WHEN home_zone_id = zone_id THEN {_ZONE}
             WHEN home_state = dominant_state THEN {_STATE}
             ELSE {_GLOBAL} END"""
    combined = proposed.selectExpr("reach AS proposed").unionByName(
        actual.selectExpr(f"{actual_reach} AS actual"), allowMissingColumns=True
    )

    def agg_exprs(column: str, reach: int) -> str:
        count = f"count_if({column} = {reach})"
        return f"{count} AS {column}_attempts, try_divide({count}, count({column})) AS {column}_share"

    tier_structs = ", ".join(
        f"struct({literal(tier)} AS tier, {agg_exprs('proposed', reach)}, {agg_exprs('actual', reach)})"
        for reach, tier in enumerate(TIERS)
    )
    return combined.selectExpr(f"inline(array({tier_structs}))")


def _explode_pools(df: DataFrame, zones: DataFrame, zone_col: str) -> DataFrame:
    """Explode each row into its zone, state and global pools. Unknown zones have no state pool."""
    pools = f"stack(3, {zone_col}, {_ZONE}, dominant_state, {_STATE}, '', {_GLOBAL})"
    with_state = with_zone(df, zones, "dominant_state", on=zone_col)
    return with_state.selectExpr(*df.columns, f"{pools} AS (pool, reach)").where(
        "pool IS NOT NULL"
    )


def _get_pool_members(drivers: DataFrame, zones: DataFrame) -> DataFrame:
    active_drivers = drivers.where("driver_status = 'active'")
    home_zones = active_drivers.selectExpr("driver_id", "hire_date", "home_zone_id")
    return _explode_pools(home_zones, zones, "home_zone_id")


def _with_nearest_pool(
    attempts: DataFrame, members: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add each attempt's ``pool``, ``reach`` and ``candidate_count``, computed per zone-day."""
    zone_days = attempts.selectExpr("zone_id", f"{ATTEMPT_DATE} AS day").distinct()
    candidate_pools = _explode_pools(zone_days, zones, "zone_id")
    hires = members.selectExpr(*_POOL_KEYS, "hire_date AS day", "1 AS hired")
    timeline = hires.union(candidate_pools.selectExpr(*_POOL_KEYS, "day", "0 AS hired"))
    # Pre-aggregate by day so each window partition has one row per date, even for the global pool.
    daily_hires = timeline.groupBy(*_POOL_KEYS, "day").agg(
        *aliased_columns(hired="sum(hired)")
    )
    pool_sizes = daily_hires.selectExpr(
        *_POOL_KEYS,
        "day",
        "sum(hired) OVER (PARTITION BY pool, reach ORDER BY day) AS size",
    )
    eligible = lookup_join(
        candidate_pools, pool_sizes.where("size > 0"), *_POOL_KEYS, "day", how="inner"
    )
    nearest = eligible.groupBy("zone_id", "day").agg(
        *aliased_columns(best="min(struct(reach, pool, size))")
    )
    return lookup_join(attempts, nearest, "zone_id", day=ATTEMPT_DATE).selectExpr(
        "attempt_id",
        "best.pool",
        f"coalesce(best.reach, {_NONE}) AS reach",
        "coalesce(best.size, 0) AS candidate_count",
    )
