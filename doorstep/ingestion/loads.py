"""Ingestion jobs for the shop exports and fleet feeds, plus a pipeline that runs them all."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from doorstep.ingestion import fleet
from doorstep.ingestion.export_records import ParsedExports
from doorstep.ingestion.feeds import FEEDS
from doorstep.ingestion.landed import read_weather
from doorstep.ingestion.landing import LandingArea, LoadMode
from doorstep.operators.frames import literal_dataframe
from doorstep.session import run_concurrently
from doorstep.sources.exports import read_exports
from doorstep.sources.raw import read_as_delivered
from doorstep.sources.scratch import materialize

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "source_name string, table_name string, landed_rows bigint, zone_count bigint"
)
_REPORTS = "outcome_reports"


@dataclass(frozen=True)
class IngestionResult:
    """A job's validation results per file or row, and its landed row count per table."""

    verdicts: DataFrame
    row_counts: dict[str, int]


def ingest_exports(
    files: DataFrame, area: LandingArea, mode: LoadMode = LoadMode.FULL_REFRESH
) -> IngestionResult:
    """Load the valid files of all complete drops into one landing table per feed.

    Failed checks are written to the quarantine table ``export_failures``, and feeds missing from a
    drop to ``missing_feeds``. Each run saves an outcome report, and each table's metadata records
    which reports have been applied to it. An append skips files that those reports mark as loaded,
    so repaired files are picked up and no file is loaded twice.
    """
    report_name = f"export_outcomes/{uuid4().hex}"
    with area.loading("shop", list(FEEDS), mode) as load:
        parsed = ParsedExports(files)

        def validate_files() -> DataFrame:
            failures = area.quarantine("export_failures")
            if count := failures.replace(parsed.failures()):
                log.warning(
                    "%d check(s) failed in the exports; see %s", count, failures.path
                )
            results = parsed.outcomes(failures.read())
            results.write.parquet(area.checkpoint_path(report_name))
            return area.spark.read.schema(results.schema).parquet(
                area.checkpoint_path(report_name)
            )

        def report_missing_feeds() -> None:
            missing = area.quarantine("missing_feeds")
            if count := missing.replace(
                parsed.completeness.where("feed_state <> 'present'")
            ):
                log.warning("Drops lack %d feed(s) in all; see %s", count, missing.path)

        outcomes, _ = run_concurrently(area.spark, validate_files, report_missing_feeds)

        def land_feed(feed: str) -> None:
            prior_reports = load.kept_notes(feed).get(_REPORTS, [])
            all_outcomes = outcomes
            if prior_reports:
                reports = area.spark.read.parquet(
                    *map(area.checkpoint_path, prior_reports)
                )
                landed = reports.where("outcome = 'loaded'").replace(
                    "loaded", "landed", "outcome"
                )
                all_outcomes = outcomes.unionByName(landed)
            feed_df = parsed.loaded_rows(feed, all_outcomes)
            # Without report metadata, previously loaded data can only be identified by drop ID.
            keys = [] if prior_reports else ["drop_id"]
            load.land(
                feed, feed_df, keys, notes={_REPORTS: [*prior_reports, report_name]}
            )

        run_concurrently(area.spark, *(partial(land_feed, feed) for feed in FEEDS))
    return IngestionResult(outcomes, load.row_counts)


def ingest_roster(
    rosters: DataFrame, area: LandingArea, mode: LoadMode = LoadMode.FULL_REFRESH
) -> IngestionResult:
    """Land and cache the valid drivers from the latest roster, and quarantine invalid rows."""
    validated = fleet.validate_latest_roster(rosters)
    return _ingest_validated(
        validated, area, "drivers", ["driver_id", "snapshot_at"], mode
    )


def ingest_attempts(
    attempts: DataFrame, area: LandingArea, mode: LoadMode = LoadMode.FULL_REFRESH
) -> IngestionResult:
    """Land and cache the valid delivery attempts, and quarantine invalid rows."""
    validated = fleet.validate_attempts(attempts)
    return _ingest_validated(validated, area, "delivery_attempts", ["attempt_id"], mode)


def ingest_all(
    data_dir: str,
    area: LandingArea,
    shop_mode: LoadMode = LoadMode.FULL_REFRESH,
    fleet_mode: LoadMode = LoadMode.FULL_REFRESH,
) -> DataFrame:
    """Ingest the shop exports, then the fleet feeds, and return one summary row per landing table.

    Weather is ingested by a separately scheduled job. It is only counted here, with counts of zero
    if none has been landed yet.
    """
    spark = area.spark
    shop = ingest_exports(read_exports(spark, data_dir), area, shop_mode)
    weather_summary = read_weather(spark, data_dir, area.target).selectExpr(
        "'weather' AS source_name",
        "'weather_daily' AS table_name",
        "count(*) AS landed_rows",
        "count(DISTINCT zone_id) AS zone_count",
    )
    read_raw = partial(read_as_delivered, spark, data_dir)
    drivers, attempts = run_concurrently(
        spark,
        lambda: ingest_roster(read_raw("driver_rosters"), area, fleet_mode),
        lambda: ingest_attempts(read_raw("delivery_attempts"), area, fleet_mode),
    )
    summary_rows = [
        {"source_name": source_name, "table_name": table_name, "landed_rows": row_count}
        for source_name, result in (
            ("shop", shop),
            ("fleet", drivers),
            ("fleet", attempts),
        )
        for table_name, row_count in result.row_counts.items()
    ]
    return literal_dataframe(spark, summary_rows, _SUMMARY_SCHEMA).unionByName(
        weather_summary
    )


def _ingest_validated(
    validated: DataFrame,
    area: LandingArea,
    name: str,
    keys: Sequence[str],
    mode: LoadMode,
) -> IngestionResult:
    with area.loading("fleet", [name], mode) as load:
        results = materialize(validated, name)
        accepted = results.where("is_accepted").drop(*fleet.VALIDATION_COLUMNS)
        rejected = results.where("NOT is_accepted").drop("is_accepted")

        def land_and_cache() -> None:
            if load.land(name, accepted, keys):
                area.cache(name).replace(accepted)

        run_concurrently(
            area.spark, lambda: area.quarantine(name).replace(rejected), land_and_cache
        )
    return IngestionResult(results, load.row_counts)
