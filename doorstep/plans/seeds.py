"""Write the seed tables, with their validation and logging."""

import logging

from pyspark.sql import DataFrame

from doorstep.demand import impact
from doorstep.operators.frames import observe_metrics
from doorstep.plans.warehouse import Warehouse
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize
from doorstep.zones import grid, hexagons

log = logging.getLogger(__name__)


def store_zone_seed(warehouse: Warehouse) -> DataFrame:
    """Write the zone seed and log the number of points outside the service area."""
    zones, observation = observe_metrics(
        warehouse.zone_centroids, points="coalesce(sum(point_count), 0)"
    )
    table = warehouse.table("zone_centroids")
    _, total = run_concurrently(
        warehouse.spark, lambda: table.replace(zones), warehouse.stage_points.count
    )
    log.info(
        "%d of %d points lie outside the service area",
        total - observation.get["points"],
        total,
    )
    return warehouse.use("zone_centroids", table.read())


def store_zone_and_zip_seeds(warehouse: Warehouse) -> None:
    """Write the zone and zip map seeds from a single scan, then validate the written map."""
    point_counts = materialize(
        grid.count_points(warehouse.located_points), "point_tally"
    )
    warehouse.use("located_points", point_counts)
    zones, zip_map = run_concurrently(
        warehouse.spark,
        lambda: store_zone_seed(warehouse),
        lambda: warehouse.store("zip_zone_map"),
    )
    grid.check_zip_map(zip_map, zones)


def ensure_zone_and_zip_seeds(warehouse: Warehouse) -> None:
    """Write the zone and zip map seeds unless both are already materialized."""
    if not all(map(warehouse.is_computed, ("zone_centroids", "zip_zone_map"))):
        store_zone_and_zip_seeds(warehouse)


def store_hexagon_seeds(warehouse: Warehouse, resolution: int) -> DataFrame:
    """Write hexagonal zones and their zip map from a single scan; return zones with zip counts.

    These are stored alongside the square grid seeds. The warehouse still uses the square grid,
    because the fleet and weather feeds reference its zone IDs.
    """
    point_counts = materialize(
        hexagons.assign_cells(warehouse.stage_points, resolution), "hexagon_tally"
    )
    cells = hexagons.cells(resolution)

    def write_seed(name: str, df: DataFrame) -> DataFrame:
        table = warehouse.seed_table(name)
        table.replace(df)
        return table.read()

    zones, zip_map = run_concurrently(
        warehouse.spark,
        lambda: write_seed("hexagon_zones", grid.zone_centroids(point_counts, cells)),
        lambda: write_seed("hexagon_zip_map", grid.zip_zone_map(point_counts, cells)),
    )
    return grid.with_zip_count(zones, zip_map)


def store_holiday_seed(warehouse: Warehouse) -> DataFrame:
    """Validate and write the tiered holidays, and log problems in the holiday API responses."""

    def log_invalid_entries() -> None:
        invalid_entries = warehouse.holiday_entries.where("problem IS NOT NULL")
        for year, problem, count in (
            invalid_entries.groupBy("holiday_year", "problem").count().collect()
        ):
            log.warning("Holidays of %d: %s (%d)", year, problem, count)

    def write_seed() -> DataFrame:
        warehouse.keep("holiday_seed")
        impact.validate_day_tiers(
            warehouse.holiday_seed, "holiday_date", "holiday_impact_tier"
        )
        return warehouse.store("holiday_seed")

    return run_concurrently(warehouse.spark, write_seed, log_invalid_entries)[0]


def store_campaign_seed(warehouse: Warehouse) -> DataFrame:
    """Validate and write the tiered campaign days, and log campaign and holiday overlaps."""

    def log_overlaps() -> None:
        days = impact.with_holiday_overlap(warehouse.campaign_days, warehouse.holidays)
        counts = days.selectExpr(
            "count_if(claims > 1)", "count_if(is_holiday_overlap)"
        ).first()
        log.info(
            "%d day(s) are claimed by several campaigns, and %d are holidays too",
            *counts
        )

    def write_seed() -> DataFrame:
        warehouse.keep("commercial_event_seed")
        impact.validate_day_tiers(
            warehouse.commercial_event_seed, "event_date", "event_tier"
        )
        return warehouse.store("commercial_event_seed")

    return run_concurrently(warehouse.spark, write_seed, log_overlaps)[0]


def store_calendar_seeds(warehouse: Warehouse) -> None:
    """Write both calendar seeds from a shared impact ranking, so orders are scanned only once."""
    warehouse.keep("impact_ranking")
    run_concurrently(
        warehouse.spark,
        lambda: store_holiday_seed(warehouse),
        lambda: store_campaign_seed(warehouse),
    )
