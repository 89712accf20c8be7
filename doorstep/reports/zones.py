"""Zone demand, failure and staffing reports. ``orders_per_zone`` supplies ``order_count``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from doorstep.functions.sql import aliased_columns
from doorstep.marts.attempts import FAILED
from doorstep.zones.grid import with_zone


def profile(
    orders_per_zone: DataFrame, attempts: DataFrame, dim_zone: DataFrame
) -> DataFrame:
    """Compute order volume, failures and driver workload for each active zone in ``dim_zone``."""
    attempt_stats = attempts.groupBy("zone_id").agg(
        *aliased_columns(
            total_attempts="count(*)",
            failed_attempts=f"count_if({FAILED})",
            driver_count="count(DISTINCT driver_id)",
        )
    )
    count_columns = ["order_count", "total_attempts", "failed_attempts", "driver_count"]
    active_zones = orders_per_zone.join(attempt_stats, "zone_id", "full").fillna(
        0, count_columns
    )
    return with_zone(active_zones, dim_zone, "zone_label", how="inner").selectExpr(
        "zone_id",
        "zone_label",
        *count_columns,
        "try_divide(failed_attempts, total_attempts) AS failure_rate",
        "try_divide(total_attempts, driver_count) AS attempts_per_driver",
    )


def driver_coverage(
    orders_per_zone: DataFrame, drivers: DataFrame, zones: DataFrame, top: int
) -> DataFrame:
    """Rank driver home zones by order volume, with orders per driver and share of all addresses."""
    drivers_per_zone = drivers.groupBy(*aliased_columns(zone_id="home_zone_id")).agg(
        *aliased_columns(driver_count="count(*)")
    )
    staffed_zones = with_zone(
        orders_per_zone.join(drivers_per_zone, "zone_id"), zones, "point_count"
    )
    total_points = zones.selectExpr("sum(point_count)").scalar()
    return (
        staffed_zones.selectExpr("*", "order_count / driver_count AS orders_per_driver")
        .withColumn("point_share", col("point_count") / total_points)
        .drop("point_count")
        .orderBy(desc("order_count"), "zone_id")
        .limit(top)
    )
