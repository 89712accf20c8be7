"""Warehouse models, defined as lazy query plans over the raw tables."""

from datetime import datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from doorstep.demand import impact, special_days
from doorstep.errors import MissingTableError
from doorstep.ingestion import landed
from doorstep.marts import attempts, dimensions, drivers, orders
from doorstep.operators.frames import repartition_by_keys
from doorstep.operators.joins import lookup_join, prefilter_for_join
from doorstep.operators.key_sets import filter_by_key_bitmap
from doorstep.session import run_concurrently
from doorstep.settings import DEFAULT_SETTINGS, Settings
from doorstep.sources.raw import read_table
from doorstep.sources.scratch import materialize
from doorstep.staging import fleet, shop, weather
from doorstep.zones import grid

# Many jobs need only part of a model and use a cheaper, partial model instead.
# Once the full model is materialized, it replaces the partial models listed here.
_SUBSTITUTES_FOR = {
    "order_lifecycle": ("order_outcomes", "zoned_orders"),
    "fact_order_lifecycle": ("order_fact_core",),
    "fact_delivery_attempts": ("flagged_attempts",),
    "fact_driver_daily": ("driver_work_days",),
    "dim_weather": ("rated_weather",),
    "dim_driver": ("driver_versions",),
}


class Models:
    """The transformation DAG, with one property per model.

    Models are evaluated lazily, so a job reads only the raw tables that its models depend on.
    If ``landing`` (an ingestion run's target) is set, shop and fleet data are read from it instead.
    Fetched weather ingested there, or into ``weather_landing``, extends the raw weather table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        landing: str | None = None,
        weather_landing: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self.landing = landing and str(landing)
        self.weather_landing = str(weather_landing) if weather_landing else self.landing
        # Staging models whose raw tables the job skips; excluded from views and quality checks.
        self.unread: set[str] = set()
        self._computed: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, using the landing area where applicable."""
        if name == "weather_daily":
            return landed.read_weather(self.spark, self.data_dir, self.weather_landing)
        if self.landing and name in landed.LANDED_TABLES:
            return landed.read_landed(self.spark, self.landing, name)
        return read_table(self.spark, self.data_dir, name)

    def landed_feed(self, feed: str) -> DataFrame:
        """Read all records of a shop feed from the landing area."""
        if not self.landing:
            raise MissingTableError(
                f"The feed {feed} has no raw table; give a landing folder"
            )
        return landed.read_landed_feed(self.spark, self.landing, feed)

    def use(self, name: str, materialized_df: DataFrame) -> DataFrame:
        """Register a materialized DataFrame as the model ``name`` for all subsequent plans."""
        for model_name in (name, *_SUBSTITUTES_FOR.get(name, ())):
            setattr(self, model_name, materialized_df)
            self._computed.add(model_name)
        return materialized_df

    def is_computed(self, name: str) -> bool:
        """Return whether the model ``name`` is materialized."""
        return name in self._computed

    def keep(self, *names: str) -> None:
        """Materialize models for reuse across steps, skipping those already materialized."""

        def materialize_model(name: str) -> None:
            self.use(name, materialize(self[name], name))

        pending = [name for name in names if name not in self._computed]
        run_concurrently(
            self.spark, *(partial(materialize_model, name) for name in pending)
        )

    def with_one_point_scan(self) -> Self:
        """Share one coordinate scan between the zones and the zip map, for jobs that need both."""
        if "zone_centroids" not in self._computed:
            # Spark reuses a shuffle only if both subplans are identical. With nullable zips, a join
            # would push a null filter into one of them. The fill is safe, as no real zip is empty.
            points = self.located_points.fillna({"zip_code_prefix": ""})
            self.located_points = grid.count_points(points)
        return self

    def with_one_weather_shuffle(self) -> Self:
        """Share one shuffle by zone between staged and rated weather, for jobs that write both."""
        if not self._computed & {"stage_weather", "rated_weather"}:
            self.keep("rated_weather")
            self.stage_weather = self.rated_weather.select(*self.stage_weather.columns)
        return self

    def with_settled_drops(self) -> Self:
        """Materialize staged orders and customers so their landed batches are deduplicated once."""
        self.keep("stage_orders", "stage_customers")
        return self

    # Staging

    @cached_property
    def stage_orders(self) -> DataFrame:
        return shop.orders(self.raw("shop_orders"))

    @cached_property
    def stage_order_items(self) -> DataFrame:
        return shop.order_items(self.raw("order_items"))

    @cached_property
    def stage_customers(self) -> DataFrame:
        return shop.customers(self.raw("shop_customers"))

    @cached_property
    def stage_points(self) -> DataFrame:
        return shop.points(self.raw("geo_points"))

    @cached_property
    def stage_geolocation(self) -> DataFrame:
        return shop.geolocation(self.stage_points)

    @cached_property
    def stage_rosters(self) -> DataFrame:
        return fleet.rosters(self.raw("driver_rosters"))

    @cached_property
    def stage_drivers(self) -> DataFrame:
        return fleet.drivers(self.raw("driver_rosters"))

    @cached_property
    def stage_attempts(self) -> DataFrame:
        return fleet.attempts(self.raw("delivery_attempts"))

    @cached_property
    def stage_weather(self) -> DataFrame:
        return weather.zone_days(self.raw("weather_daily"))

    # Staging for feeds that exist only in the landing area

    @cached_property
    def stage_payments(self) -> DataFrame:
        return shop.payments(self.landed_feed("payments"))

    @cached_property
    def stage_reviews(self) -> DataFrame:
        return self.landed_feed("reviews")

    @cached_property
    def stage_sellers(self) -> DataFrame:
        return shop.sellers(self.landed_feed("sellers"))

    @cached_property
    def stage_category_names(self) -> DataFrame:
        return self.landed_feed("categories")

    @cached_property
    def stage_products(self) -> DataFrame:
        categories = shop.categories(self.stage_category_names)
        return shop.products(self.landed_feed("products"), categories)

    # Zone seeds

    @cached_property
    def located_points(self) -> DataFrame:
        return grid.assign_cells(self.stage_points)

    @cached_property
    def zone_centroids(self) -> DataFrame:
        return grid.zone_centroids(self.located_points)

    @cached_property
    def zip_zone_map(self) -> DataFrame:
        return grid.zip_zone_map(self.located_points)

    # Calendar seeds

    @cached_property
    def holiday_entries(self) -> DataFrame:
        return special_days.holiday_entries(self.raw("holiday_responses"))

    @cached_property
    def holidays(self) -> DataFrame:
        return special_days.holidays(self.holiday_entries)

    @cached_property
    def campaign_days(self) -> DataFrame:
        return special_days.campaign_days(self.raw("commercial_events"))

    @cached_property
    def typed_days(self) -> DataFrame:
        window = self.settings.clean_window
        return impact.typed_days(
            self.stage_orders, self.holidays, self.campaign_days, window
        )

    @cached_property
    def impact_ranking(self) -> DataFrame:
        return impact.rank_event_impact(self.typed_days)

    @cached_property
    def holiday_seed(self) -> DataFrame:
        return impact.assign_holiday_tiers(self.holidays, self.impact_ranking)

    @cached_property
    def commercial_event_seed(self) -> DataFrame:
        return impact.assign_campaign_tiers(self.campaign_days, self.impact_ranking)

    # Intermediate models

    @cached_property
    def order_item_totals(self) -> DataFrame:
        if self.landing:
            latest_items = landed.read_latest_order_items(self.spark, self.landing)
            return orders.item_totals(shop.order_items(latest_items))
        return orders.item_totals(self.stage_order_items)

    @cached_property
    def order_outcomes(self) -> DataFrame:
        return orders.with_outcomes(self.stage_orders)

    @cached_property
    def zoned_orders(self) -> DataFrame:
        orders_with_zone = grid.assign_order_zones(
            self.stage_orders, self.stage_customers, self.zip_zone_map
        )
        return orders.with_outcomes(orders_with_zone)

    @cached_property
    def orders_per_zone(self) -> DataFrame:
        if "zoned_orders" in self._computed:
            orders_with_zone = self.zoned_orders.where("zone_id IS NOT NULL")
            return (
                orders_with_zone.groupBy("zone_id")
                .count()
                .toDF("zone_id", "order_count")
            )
        return grid.count_orders_by_zone(
            self.stage_orders, self.stage_customers, self.zip_zone_map
        )

    @cached_property
    def order_lifecycle(self) -> DataFrame:
        return self.lifecycle_as_of(cutoff=None)

    @cached_property
    def order_fact_core(self) -> DataFrame:
        return orders.fact_without_lookups(self.stage_orders, self.settings.calendar)

    @cached_property
    def flagged_attempts(self) -> DataFrame:
        return attempts.with_order_flags(self.stage_attempts)

    @cached_property
    def rated_weather(self) -> DataFrame:
        if "stage_weather" in self._computed:
            return dimensions.with_weather_severity(
                repartition_by_keys(self.stage_weather, "zone_id")
            )
        # Repartition by zone so that deduplication and severity rating share one shuffle.
        weather_by_zone = repartition_by_keys(self.raw("weather_daily"), "zone_id")
        return dimensions.with_weather_severity(weather.zone_days(weather_by_zone))

    @cached_property
    def driver_history(self) -> DataFrame:
        return drivers.history(self.stage_rosters)

    @cached_property
    def driver_versions(self) -> DataFrame:
        return drivers.build_versions(self.driver_history)

    @cached_property
    def driver_work_days(self) -> DataFrame:
        return drivers.build_active_days(
            self.stage_attempts, self.driver_versions, self.settings.calendar
        )

    # Marts

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(
            self.holiday_seed, self.commercial_event_seed, self.settings
        )

    @cached_property
    def dim_zone(self) -> DataFrame:
        return dimensions.dim_zone(self.zone_centroids)

    @cached_property
    def dim_weather(self) -> DataFrame:
        return dimensions.dim_weather(
            self.rated_weather, self.dim_zone, self.settings.calendar
        )

    @cached_property
    def dim_weather_for_bi(self) -> DataFrame:
        return dimensions.filter_referenced_weather(
            self.dim_weather, self.zoned_orders, self.stage_attempts
        )

    @cached_property
    def dim_driver(self) -> DataFrame:
        return drivers.build_dimension(self.driver_versions, self.dim_zone)

    @cached_property
    def dim_failed_reason(self) -> DataFrame:
        return dimensions.dim_failed_reason(self.spark)

    @cached_property
    def fact_order_lifecycle(self) -> DataFrame:
        return orders.fact(self.order_lifecycle, self.settings.calendar)

    @cached_property
    def fact_delivery_attempts(self) -> DataFrame:
        return self.attempt_fact_of(self.flagged_attempts)

    @cached_property
    def fact_driver_daily(self) -> DataFrame:
        return drivers.build_daily_fact(
            self.stage_attempts, self.driver_versions, self.settings.calendar
        )

    @cached_property
    def bridge_order_failed_reason(self) -> DataFrame:
        return attempts.failed_reason_bridge(self.stage_attempts)

    # Models over a subset of the input, for drill-downs and incremental loads

    def attempt_columns(self, *columns: str) -> DataFrame:
        """Select columns of the staged attempts, deduplicating without reading other columns."""
        if "stage_attempts" in self._computed:
            return self.stage_attempts.select(*columns)
        return self.raw("delivery_attempts").select("attempt_id", *columns).distinct()

    def lifecycle_as_of(self, cutoff: datetime | None) -> DataFrame:
        """Build the lifecycle of every order, as of ``cutoff`` if given."""
        daily_weather = self.stage_weather
        if self._computed >= {"stage_weather", "zip_zone_map"}:
            orders_with_zone = grid.assign_order_zones(
                self.stage_orders, self.stage_customers, self.zip_zone_map
            )
            delivery_keys = orders_with_zone.selectExpr(
                "zone_id", "date(delivered_at) AS weather_date"
            )
            daily_weather = filter_by_key_bitmap(
                daily_weather, delivery_keys, weather.ZONE_DAY
            )
        return orders.lifecycle(
            orders.as_of(self.stage_orders, cutoff),
            self.order_item_totals,
            self.stage_customers,
            self.zip_zone_map,
            daily_weather,
        )

    def rated_weather_of(self, zones: DataFrame) -> DataFrame:
        """Return severity-rated weather for the given zones, filtering before any transformation."""
        is_materialized = "rated_weather" in self._computed
        weather_df = (
            self.rated_weather if is_materialized else self.raw("weather_daily")
        )
        filtered_df = lookup_join(
            weather_df, zones.select("zone_id").distinct(), "zone_id", how="left_semi"
        )
        return (
            filtered_df
            if is_materialized
            else dimensions.with_weather_severity(weather.zone_days(filtered_df))
        )

    def order_fact_of(
        self, staged_orders: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        """Build fact rows for the given staged orders, as of ``cutoff`` if given."""
        lifecycles = orders.lifecycle(
            orders.as_of(staged_orders, cutoff),
            prefilter_for_join(self.order_item_totals, "order_id", staged_orders),
            prefilter_for_join(self.stage_customers, "customer_id", staged_orders),
            self.zip_zone_map,
            prefilter_for_join(
                self.stage_weather, "weather_date", staged_orders, "date(delivered_at)"
            ),
        )
        return orders.fact(lifecycles, self.settings.calendar)

    def attempt_fact_of(self, staged_attempts: DataFrame) -> DataFrame:
        """Build fact rows for the given staged attempts."""
        daily_weather = prefilter_for_join(
            self.stage_weather, "weather_date", staged_attempts, attempts.ATTEMPT_DATE
        )
        return attempts.with_dimension_keys(
            staged_attempts,
            self.dim_zone,
            daily_weather,
            self.driver_versions,
            self.settings.calendar,
        )
