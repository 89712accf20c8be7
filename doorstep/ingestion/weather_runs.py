"""Plan weather fetches and land the results incrementally, one slice of runs at a time."""

import logging

from pyspark.sql import DataFrame

from doorstep.domain import WEATHER_PROVIDER
from doorstep.functions.sql import literal, aliased_columns
from doorstep.ingestion import weather_responses, weather_rules
from doorstep.ingestion.landing import LandingArea, LoadMode
from doorstep.operators.frames import spread
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import number_in_slices
from doorstep.session import run_concurrently
from doorstep.sources.scratch import materialize
from doorstep.sources.tables import Table

log = logging.getLogger(__name__)

# Weather API quota limits.
ZONES_PER_BATCH = 10
BATCHES_PER_RUN = 8

_SOURCE, _TABLE = "weather", "weather_daily"
_LANDED_SCHEMA = """
    fetch_run_id bigint, zone_id string, weather_date date, temp_avg_c double, temp_min_c double,
    temp_max_c double, precipitation_mm double, provider string, loaded_at timestamp_ntz"""


def fetch_plan(
    zones: DataFrame,
    landed: DataFrame,
    zones_per_batch: int = ZONES_PER_BATCH,
    batches_per_run: int = BATCHES_PER_RUN,
) -> DataFrame:
    """Assign zones with no landed weather to batches and scheduled runs, in zone ID order."""
    pending = zones.join(landed.select("zone_id").distinct(), "zone_id", "left_anti")
    # Zone IDs sort by grid row first, so each grid row can be numbered independently.
    numbered = number_in_slices(pending, [], "centroid_lat", ["zone_id"])
    zones_per_run = zones_per_batch * batches_per_run
    return numbered.selectExpr(
        "zone_id",
        "centroid_lat",
        "centroid_lng",
        f"(position - 1) DIV {zones_per_batch} + 1 AS batch_number",
        f"(position - 1) DIV {zones_per_run} + 1 AS run_number",
        f"(position - 1) DIV {zones_per_run} = (group_size - 1) DIV {zones_per_run} AS is_last_run",
    )


def land_runs(
    responses: DataFrame, area: LandingArea, max_runs: int | None = None
) -> None:
    """Land all pending fetch runs, or up to ``max_runs``, and log whether more remain."""
    has_more = land_next_runs(responses, area, max_runs)
    if has_more and max_runs is None:
        # The first call only completed a previously interrupted slice.
        has_more = land_next_runs(responses, area)
    log.info(
        "More fetch runs are waiting" if has_more else "All fetch runs are handled"
    )


def land_next_runs(
    responses: DataFrame, area: LandingArea, max_runs: int | None = None
) -> bool:
    """Land up to ``max_runs`` pending fetch runs and return whether more remain.

    A run with any invalid row is rejected entirely, and its failures are quarantined. A slice's
    runs are checkpointed before processing starts. An interrupted slice is retried, and writes to
    each table are idempotent, so no run is lost or duplicated.

    A processed run with late-arriving responses is revalidated, and its rows are replaced.
    """
    if max_runs is not None and max_runs < 1:
        raise ValueError(f"max_runs must be at least 1, not {max_runs}")
    checkpoint = Table(area.spark, area.checkpoint_path("weather_runs"))
    slice_id = checkpoint.notes.get("finished", 0) + 1
    is_resumed = checkpoint.notes.get("claimed") == slice_id
    pending = _find_unclaimed_runs(responses, checkpoint)
    if max_runs:
        pending = pending.orderBy("fetch_run_id").limit(max_runs)
    num_claimed = checkpoint.append_once(
        pending.selectExpr("*", f"{slice_id} AS slice"), "claimed", slice_id
    )
    runs = checkpoint.read().where(f"slice = {slice_id}")
    if num_claimed or is_resumed and not runs.isEmpty():
        reruns = runs.where("is_redone")
        has_reruns = slice_id > 1 and not reruns.isEmpty()
        _land_slice(
            _filter_responses_by_run(responses, runs),
            area,
            slice_id,
            reruns if has_reruns else None,
        )
    checkpoint.annotate({"finished": slice_id})
    may_have_more = is_resumed or num_claimed == max_runs
    return may_have_more and not _find_unclaimed_runs(responses, checkpoint).isEmpty()


def read_landed_runs(area: LandingArea) -> DataFrame:
    """Read all rows landed by ``land_next_runs``."""
    return area.table(_SOURCE, _TABLE).read_or_empty(_LANDED_SCHEMA)


def _find_unclaimed_runs(responses: DataFrame, checkpoint: Table) -> DataFrame:
    """Return runs that are new or have more ``responses`` than when they were last claimed."""
    runs = responses.groupBy("fetch_run_id").agg(*aliased_columns(responses="count(*)"))
    if not checkpoint.exists:
        return runs.selectExpr("*", "false AS is_redone")
    claimed = (
        checkpoint.read()
        .groupBy("fetch_run_id")
        .agg(*aliased_columns(seen="max(responses)"))
    )
    pending = lookup_join(runs, claimed, "fetch_run_id").where(
        "responses > coalesce(seen, 0)"
    )
    return pending.selectExpr(*runs.columns, "seen IS NOT NULL AS is_redone")


def _filter_responses_by_run(responses: DataFrame, runs: DataFrame) -> DataFrame:
    # The range predicate lets the scan skip files that belong to other slices.
    min_id, max_id = runs.selectExpr("min(fetch_run_id)", "max(fetch_run_id)").first()
    in_range = responses.where(f"fetch_run_id BETWEEN {min_id} AND {max_id}")
    return lookup_join(spread(in_range), runs, "fetch_run_id", how="left_semi")


def _land_slice(
    responses: DataFrame, area: LandingArea, slice_id: int, reruns: DataFrame | None
) -> None:
    def upsert_slice(table: Table, df: DataFrame) -> int:
        if reruns is None or table.notes.get("slice", slice_id) >= slice_id:
            return table.append_once(df, "slice", slice_id)
        unchanged = lookup_join(table.read(), reruns, "fetch_run_id", how="left_anti")
        table.replace(unchanged.unionByName(df), notes={"slice": slice_id})
        return df.count()

    with area.loading(_SOURCE, [_TABLE], LoadMode.APPEND) as load:
        fetched = weather_responses.days(
            weather_responses.validate_responses(responses),
            f"{literal(WEATHER_PROVIDER)} AS provider",
            "fetched_at AS loaded_at",
        )
        daily_weather = materialize(fetched.drop("response_id"), "fetched_weather")
        quarantine = area.quarantine(_TABLE)
        if count := upsert_slice(
            quarantine, weather_rules.find_run_failures(daily_weather)
        ):
            log.warning(
                "%d check(s) failed in the fetched weather; see %s",
                count,
                quarantine.path,
            )
        rejected_runs = quarantine.read().selectExpr("fetch_run_id").distinct()
        accepted = lookup_join(
            daily_weather, rejected_runs, "fetch_run_id", how="left_anti"
        )
        row_count, _ = run_concurrently(
            area.spark,
            lambda: upsert_slice(area.table(_SOURCE, _TABLE), accepted),
            lambda: upsert_slice(area.cache("fetched_weather"), accepted),
        )
        load.succeed(_TABLE, row_count)
