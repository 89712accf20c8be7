"""Full star schema build: seeds, history, intermediate tables, marts and data quality checks."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.sql import literal
from doorstep.marts.dimensions import filter_weather_by_fact_keys
from doorstep.operators.frames import literal_dataframe, observe_metrics, union_all
from doorstep.operators.key_sets import count_rows_and_keys
from doorstep.plans import seeds
from doorstep.plans.updates import (
    update_attempt_fact,
    update_driver_history,
    update_order_fact,
)
from doorstep.plans.warehouse import MART_KEYS, Warehouse, open_models
from doorstep.quality.suite import BUILD_CHECKS, Check
from doorstep.session import run_concurrently
from doorstep.sources.files import Folder

log = logging.getLogger(__name__)


def build_warehouse(warehouse: Warehouse, *, merge_facts: bool = False) -> DataFrame:
    """Write all models and check results, and return each mart's row and key counts.

    Each table is replaced atomically and the build is idempotent, so an interrupted build can
    simply be rerun. Check failures are stored and logged but don't remove any rows.

    Args:
        merge_facts: Merge into the stored order and attempt facts instead of overwriting them.
    """
    build_marts(warehouse, merge_facts=merge_facts)
    check_tasks = [
        partial(_run_and_store_check, warehouse, name, check)
        for name, check in BUILD_CHECKS.items()
    ]
    summary_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.record_build(mart_counts(warehouse)),
        warehouse.create_views,
        *check_tasks,
    )
    return summary_df


def build_marts(warehouse: Warehouse, *, merge_facts: bool = False) -> None:
    """Write all models in dependency order, building independent models concurrently."""
    spark = warehouse.spark
    Folder(spark, warehouse.target).check_writable()

    def make_store_tasks(*names: str) -> list[partial]:
        return [partial(warehouse.store, name) for name in names]

    def build_dim_zone() -> None:
        seeds.ensure_zone_and_zip_seeds(warehouse)
        warehouse.store("dim_zone")

    def build_dim_date() -> None:
        seeds.store_calendar_seeds(warehouse)
        warehouse.store("dim_date")

    def merge_fact_tables() -> None:
        merge_tasks = (
            partial(update, warehouse)
            for update in (update_order_fact, update_attempt_fact)
        )
        run_concurrently(spark, *merge_tasks)
        warehouse.dim_weather_for_bi = filter_weather_by_fact_keys(
            warehouse.dim_weather,
            warehouse.fact_order_lifecycle,
            warehouse.fact_delivery_attempts,
        )
        warehouse.store("dim_weather_for_bi")

    def build_delivery_models() -> None:
        run_concurrently(
            spark,
            build_dim_zone,
            lambda: update_driver_history(warehouse),
            lambda: warehouse.with_one_weather_shuffle().store("stage_weather"),
            *make_store_tasks("stage_attempts", "order_item_totals"),
        )
        run_concurrently(
            spark,
            *make_store_tasks(
                "order_lifecycle",
                "dim_weather",
                "dim_driver",
                "bridge_order_failed_reason",
            ),
        )
        rebuild_tasks = make_store_tasks(
            "fact_order_lifecycle", "fact_delivery_attempts", "dim_weather_for_bi"
        )
        fact_tasks = [merge_fact_tables] if merge_facts else rebuild_tasks
        run_concurrently(spark, *fact_tasks, *make_store_tasks("fact_driver_daily"))

    run_concurrently(
        spark,
        build_delivery_models,
        build_dim_date,
        *make_store_tasks("dim_failed_reason"),
    )


def refresh_warehouse(warehouse: Warehouse) -> DataFrame:
    """Update all marts, building any that are missing, and return before and after row counts."""
    existing_marts = {
        name: warehouse.table(name).read_or_empty("nothing int") for name in MART_KEYS
    }
    before_df = row_counts(existing_marts).toDF("table_name", "rows_before")
    build_warehouse(warehouse, merge_facts=True)
    after_df = row_counts(
        {name: warehouse[name] for name in MART_KEYS}, "weather", "driver"
    )
    return before_df.join(
        after_df.withColumnRenamed("row_count", "rows_after"), "table_name"
    )


def row_counts(tables: Mapping[str, DataFrame], *dimensions: str) -> DataFrame:
    """Count each table's total rows and its rows with a non-null key to each dimension.

    A dimension's count is null if the table has no key column for it.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        count_exprs = []
        for dimension in dimensions:
            keys = ", ".join(
                key for key in df.columns if key.endswith(f"{dimension}_key")
            )
            count_expr = f"count(coalesce({keys}))" if keys else "bigint(NULL)"
            count_exprs.append(f"{count_expr} AS rows_with_{dimension}")
        return df.selectExpr(
            f"{literal(name)} AS table_name", "count(*) AS row_count", *count_exprs
        )

    return union_all(count_rows(name, df) for name, df in tables.items())


def open_or_build_marts(spark: SparkSession, source: str) -> Warehouse:
    """Open the warehouse at ``source``, or build one from its raw tables in a working directory."""
    models = open_models(spark, source)
    if isinstance(models, Warehouse):
        return models
    warehouse = Warehouse(spark, source)
    build_marts(warehouse)
    return warehouse


def mart_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct keys of each stored mart. A mismatch indicates fan-out."""
    return union_all(
        count_rows_and_keys(warehouse[name], keys).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, keys in MART_KEYS.items()
    )


def mart_schemas(warehouse: Warehouse) -> DataFrame:
    """Return the column names and data types of each stored mart, in stored order."""
    schemas = {name: warehouse.table(name).read().dtypes for name in MART_KEYS}
    rows = [
        {
            "table_name": name,
            "total_columns": len(columns),
            "schema_structure": ", ".join(
                f"{column} ({dtype})" for column, dtype in columns
            ),
        }
        for name, columns in schemas.items()
    ]
    schema = "table_name string, total_columns int, schema_structure string"
    return literal_dataframe(warehouse.spark, rows, schema)


def _run_and_store_check(warehouse: Warehouse, name: str, check: Check) -> None:
    results_df, observation = observe_metrics(
        check.run(warehouse), findings=f"count_if({check.is_finding})"
    )
    table = warehouse.check_results(name)
    table.replace(results_df)
    if finding_count := observation.get["findings"]:
        log.warning("%s has %d finding(s); see %s", name, finding_count, table.path)
