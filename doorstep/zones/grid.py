"""Delivery zones as cells of a square grid, and the lookups that map orders to zones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from doorstep.errors import DataQualityError
from doorstep.functions.geo import cell_centre, cell_zone_id, grid_cell, in_service_area
from doorstep.functions.sql import aliased_columns
from doorstep.operators.frames import observe_metrics
from doorstep.operators.joins import lookup_join
from doorstep.operators.picks import get_most_frequent
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize

log = logging.getLogger(__name__)

IN_SERVICE_AREA = in_service_area("latitude", "longitude")


@dataclass(frozen=True)
class CellExpressions:
    """SQL expressions that derive a zone's ID and centroid from a numeric grid ``cell``."""

    zone_id: str
    latitude: str
    longitude: str


SQUARE_CELLS = CellExpressions(cell_zone_id("cell"), *cell_centre("cell"))


def assign_cells(points: DataFrame) -> DataFrame:
    """Filter staged points to the service area, adding a grid ``cell`` and ``point_count`` of 1."""
    return points.where(IN_SERVICE_AREA).selectExpr(
        "*", f"{grid_cell('latitude', 'longitude')} AS cell", "1L AS point_count"
    )


def count_points(cell_points: DataFrame) -> DataFrame:
    """Pre-aggregate point counts by cell, zip code and state for the zones and the zip map."""
    groups = cell_points.groupBy("cell", "zip_code_prefix", "state")
    return groups.agg(*aliased_columns(point_count="sum(point_count)"))


def zone_centroids(
    cell_points: DataFrame, cell_exprs: CellExpressions = SQUARE_CELLS
) -> DataFrame:
    """Return one zone per non-empty cell with its centroid, point count and most frequent state."""
    return get_most_frequent(cell_points, ["cell"], "state", "point_count").selectExpr(
        f"{cell_exprs.zone_id} AS zone_id",
        f"{cell_exprs.latitude} AS centroid_lat",
        f"{cell_exprs.longitude} AS centroid_lng",
        "point_count",
        "state AS dominant_state",
    )


def zip_zone_map(
    cell_points: DataFrame, cell_exprs: CellExpressions = SQUARE_CELLS
) -> DataFrame:
    """Map each zip code to the zone that contains the largest share of its points."""
    return get_most_frequent(
        cell_points, ["zip_code_prefix"], "cell", "point_count"
    ).selectExpr("zip_code_prefix", f"{cell_exprs.zone_id} AS zone_id")


def with_zip_count(zones: DataFrame, zip_map: DataFrame) -> DataFrame:
    """Add the number of zip codes mapped to each zone."""
    counts_df = zip_map.groupBy("zone_id").agg(*aliased_columns(zip_count="count(*)"))
    return zones.join(counts_df, "zone_id", "left").fillna({"zip_count": 0})


def check_zip_map(zip_map: DataFrame, zones: DataFrame) -> int:
    """Raise if a zip code maps to multiple zones; log and return how many map to unknown zones."""
    zip_stats_df = (
        with_zone(zip_map.distinct(), zones, "true AS is_known")
        .groupBy("zip_code_prefix")
        .agg(*aliased_columns(entries="count(*)", known="count(is_known)"))
    )
    duplicate_count, unknown_count = zip_stats_df.selectExpr(
        "count_if(entries > 1)", "count_if(known = 0)"
    ).first()
    if duplicate_count:
        raise DataQualityError(
            f"The zip map has several entries for {duplicate_count} zip(s)"
        )
    if unknown_count:
        log.warning("The zip map places %d zip(s) in unknown zones", unknown_count)
    return unknown_count


def with_zone(
    df: DataFrame,
    zones: DataFrame,
    *columns: str,
    on: str = "zone_id",
    how: str = "left",
) -> DataFrame:
    """Add zone ``columns`` to ``df``, using ``on`` as the join key.

    The zones are safe to broadcast: regardless of the number of points, the service area has only
    641 x 721 cells.
    """
    return df.join(broadcast(zones.selectExpr(f"zone_id AS {on}", *columns)), on, how)


def assign_order_zones(
    orders: DataFrame, customers: DataFrame, zip_map: DataFrame
) -> DataFrame:
    """Add each order's zip code, state and ``zone_id``, with nulls where a lookup has no match."""
    addresses = customers.selectExpr(
        "customer_id", "zip_code_prefix", "state", "true AS has_customer"
    )
    return lookup_join(
        lookup_join(orders, addresses, "customer_id"), zip_map, "zip_code_prefix"
    )


def count_orders_by_zone(
    orders: DataFrame, customers: DataFrame, zip_map: DataFrame
) -> DataFrame:
    """Return ``order_count`` per zone, pre-aggregating before each join to shuffle fewer rows."""
    per_customer_df = orders.groupBy("customer_id").agg(
        *aliased_columns(order_count="count(*)")
    )
    sum_exprs = aliased_columns(order_count="sum(order_count)")
    per_zip_df = (
        per_customer_df.join(customers, "customer_id")
        .groupBy("zip_code_prefix")
        .agg(*sum_exprs)
    )
    return (
        per_zip_df.join(zip_map, "zip_code_prefix").groupBy("zone_id").agg(*sum_exprs)
    )


def order_zones(
    orders: DataFrame, customers: DataFrame, zip_map: DataFrame, zones: DataFrame
) -> DataFrame:
    """Eagerly map orders to zones, with a ``mapping_status`` that explains any unmapped order.

    Raises:
        DataQualityError: A duplicate customer, zip code or zone changed the number of orders.
    """
    joined_df = with_zone(
        assign_order_zones(orders, customers, zip_map), zones, "dominant_state"
    )
    mapping_df = joined_df.selectExpr(
        "order_id",
        "zip_code_prefix",
        "zone_id",
        "dominant_state",
        """CASE WHEN has_customer IS NULL THEN 'no_customer'
                WHEN zip_code_prefix IS NULL THEN 'no_zip'
                WHEN zone_id IS NULL THEN 'unknown_zip'
                ELSE 'mapped' END AS mapping_status""",
    )
    mapping_df, observation = observe_metrics(
        mapping_df, orders="count(*)", placed="count(zone_id)"
    )
    result_df, expected_count = run_concurrently(
        orders.sparkSession,
        lambda: materialize(mapping_df, "order_zones"),
        orders.count,
    )
    counts = observation.get
    if counts["orders"] != expected_count:
        raise DataQualityError(
            f"The zone lookups turned {expected_count} orders into {counts['orders']}"
        )
    log.info(
        "%d of %d orders have no zone",
        expected_count - counts["placed"],
        expected_count,
    )
    return result_df
