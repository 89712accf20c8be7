"""Storage layout and persistence for the warehouse models."""

from dataclasses import replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.keys import from_date_key
from doorstep.functions.sql import literal
from doorstep.marts import incremental
from doorstep.marts.attempts import ATTEMPT_DATE
from doorstep.plans.models import Models
from doorstep.settings import DEFAULT_SETTINGS, DateRange, Period, Settings
from doorstep.sources.files import Folder
from doorstep.sources.scratch import new_scratch_path
from doorstep.sources.tables import TableMetadata, Partitioning, Table
from doorstep.zones import grid

STAGING_VIEWS = (
    "stage_orders",
    "stage_order_items",
    "stage_customers",
    "stage_geolocation",
    "stage_drivers",
    "stage_attempts",
    "stage_weather",
)
# Available only when the warehouse is built from landed exports.
FEED_VIEWS = (
    "stage_payments",
    "stage_reviews",
    "stage_products",
    "stage_sellers",
    "stage_category_names",
)

# The date expression that determines each fact table's period partition.
FACT_DATES = {
    "fact_order_lifecycle": from_date_key("purchase_date_key"),
    "fact_delivery_attempts": ATTEMPT_DATE,
    "fact_driver_daily": from_date_key("date_key"),
}

# The unique key columns of each mart.
MART_KEYS = {
    "dim_date": ("date_key",),
    "dim_zone": ("zone_id",),
    "dim_weather": ("zone_id", "weather_date"),
    "dim_weather_for_bi": ("zone_id", "weather_date"),
    "dim_driver": ("driver_id", "version_number"),
    "dim_failed_reason": ("failed_reason_id",),
    "fact_order_lifecycle": ("order_id",),
    "fact_delivery_attempts": ("attempt_id",),
    "fact_driver_daily": ("driver_id", "date_key"),
    "bridge_order_failed_reason": ("order_id", "failed_reason_id"),
}

# Persisted models by layer directory. Staged weather and attempts are included because
# deduplicating them requires a shuffle, which every consumer would otherwise repeat.
LAYERS = {
    "seeds": (
        "zone_centroids",
        "zip_zone_map",
        "holiday_seed",
        "commercial_event_seed",
    ),
    "history": ("driver_history",),
    "intermediate": (
        "stage_weather",
        "stage_attempts",
        "order_item_totals",
        "order_lifecycle",
    ),
    "marts": tuple(MART_KEYS),
}

_LAYER_OF = {name: layer for layer, names in LAYERS.items() for name in names}
_BUILD_RECORD = "last_build"


class Warehouse(Models):
    """Models persisted under ``target``, which defaults to a new scratch directory.

    Once a model is written, downstream models read its table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        landing: str | None = None,
        weather_landing: str | None = None,
    ):
        super().__init__(spark, data_dir, settings, landing, weather_landing)
        self.target = str(target or new_scratch_path(spark, "warehouse"))
        self._zip_seed: Table | None = None

    @cached_property
    def zip_zone_map(self) -> DataFrame:
        """The zip-to-zone map. A reused seed is validated on read, as it may be hand-edited."""
        if self._zip_seed is None:
            return super().zip_zone_map
        zip_map = self._zip_seed.read()
        grid.check_zip_map(zip_map, self.zone_centroids)
        return zip_map.distinct()

    def reuse(self, *names: str) -> Self:
        """Reuse any tables that an earlier job wrote for the given models."""
        for name in names:
            table = self.table(name)
            if table.exists and name == "zip_zone_map":
                self._zip_seed = table
                self._computed.add(name)
            elif table.exists:
                self.use(name, table.read())
        return self

    def table(self, name: str) -> Table:
        """Return the table that stores a model."""
        if name in LAYERS["seeds"]:
            return self.seed_table(name)
        period = self.settings.period
        driver_daily_partitioning = Partitioning.by_period(
            FACT_DATES["fact_driver_daily"], period
        )
        partitioning = {
            "driver_history": incremental.HISTORY_PARTITIONING,
            "fact_order_lifecycle": incremental.order_partitioning(period),
            "fact_delivery_attempts": Partitioning.by_period(ATTEMPT_DATE, period),
            # The many idle-day rows are generated evenly across tasks, so no shuffle is needed.
            "fact_driver_daily": replace(driver_daily_partitioning, gather=False),
        }.get(name)
        if name in FACT_DATES and period == Period.QUARTER:
            # Each task writes to few quarterly partitions, so its files are large without a shuffle.
            partitioning = replace(partitioning, gather=False)
        path = f"{self.target}/{_LAYER_OF[name]}/{name}"
        return Table(self.spark, path, partitioning=partitioning)

    def seed_table(self, name: str) -> Table:
        """Return the table that stores a seed. Seeds use CSV to be human-readable."""
        return Table(self.spark, f"{self.target}/seeds/{name}", file_format="csv")

    def check_results(self, name: str) -> Table:
        """Return the table that stores the results of a data quality check."""
        return Table(self.spark, f"{self.target}/quality/{name}")

    def store(self, name: str) -> DataFrame:
        """Build a model in full, overwrite its table, and return the stored rows."""
        table = self.table(name)
        table.replace(self[name])
        return self.use(name, table.read())

    def fact_within(self, name: str, date_range: DateRange) -> DataFrame:
        """Read the fact rows whose ``FACT_DATES`` date is in the range, with partition pruning."""
        first_period_start = self.settings.period.start(literal(date_range.first))
        partition_filter = (
            f"period_start BETWEEN {first_period_start} AND {literal(date_range.last)}"
        )
        df = (
            self.table(name)
            .read_with_period()
            .where(partition_filter)
            .drop("period_start")
        )
        return df.where(date_range.contains(FACT_DATES[name]))

    def create_views(self) -> None:
        """Register staging and persisted models as Spark SQL temporary views of the same name.

        Each fact also gets a ``<name>_by_period`` view with the ``period_start`` partition column.
        """
        staging_views = {
            *STAGING_VIEWS,
            *(FEED_VIEWS if self.landing else ()),
        } - self.unread
        for name in {*staging_views, *_LAYER_OF}:
            self[name].createOrReplaceTempView(name)
        for name in FACT_DATES:
            self.table(name).read_with_period().createOrReplaceTempView(
                f"{name}_by_period"
            )

    def record_build(self, summary: DataFrame) -> DataFrame:
        """Write a completed build's summary, with the metadata ``open_models`` needs to reopen it."""
        build_table = Table(self.spark, f"{self.target}/{_BUILD_RECORD}")
        source_paths = {
            name: getattr(self, name)
            for name in ("data_dir", "landing", "weather_landing")
        }
        metadata = {
            name: path and Folder(self.spark, path).uri
            for name, path in source_paths.items()
        } | {
            "period": self.settings.period,
            "calendar": str(self.settings.calendar),
            "clean_window": str(self.settings.clean_window),
        }
        build_table.replace(summary, notes=metadata)
        return build_table.read()


def open_models(spark: SparkSession, source: str) -> Models:
    """Open the models for a directory containing either a built warehouse or raw tables.

    Used by reports and quality checks. For a warehouse, the models read its stored tables with the
    settings it was built with; for raw tables, they are computed on demand.
    """
    metadata = Table(spark, f"{source}/{_BUILD_RECORD}").notes
    if not metadata:
        return Models(spark, source)
    landing_paths = metadata["landing"], metadata.get("weather_landing")
    warehouse = Warehouse(
        spark, metadata["data_dir"], source, _parse_settings(metadata), *landing_paths
    )
    return warehouse.reuse(*_LAYER_OF)


def open_for_update(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    period: Period = DEFAULT_SETTINGS.period,
) -> Warehouse:
    """Open a new or existing warehouse for updating from the raw tables in ``data_dir``.

    Existing zone and zip map seeds are reused to avoid scanning the coordinates. If the target has
    a completed build, its settings and landing paths apply and ``period`` is ignored. The weather
    landing path defaults to the target itself.
    """
    target = target or new_scratch_path(spark, "warehouse")
    metadata = Table(spark, f"{target}/{_BUILD_RECORD}").notes
    settings = _parse_settings(metadata) if metadata else Settings(period=period)
    landing_paths = metadata.get("landing"), metadata.get("weather_landing") or target
    warehouse = Warehouse(spark, data_dir, target, settings, *landing_paths)
    if warehouse.reuse("zone_centroids", "zip_zone_map").is_computed("zip_zone_map"):
        warehouse.unread.add("stage_geolocation")
    return warehouse


def _parse_settings(metadata: TableMetadata) -> Settings:
    calendar, clean_window = (
        DateRange.parse(metadata[name]) for name in ("calendar", "clean_window")
    )
    return Settings(calendar, clean_window, Period(metadata["period"]))
