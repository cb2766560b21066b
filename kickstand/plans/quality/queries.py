"""Data quality tests and validated imports over a data directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from kickstand.operators.checks import find_violations
from kickstand.operators.ranking import with_global_row_number
from kickstand.parallel import run_concurrently
from kickstand.plans.demand.mart import DEMAND_LAYOUT, build_demand_mart
from kickstand.plans.demand.sql_views import register_warehouse_views
from kickstand.plans.demand.staging import build_staging_models
from kickstand.plans.quality.imports import import_checked, count_import_outcomes
from kickstand.plans.quality.integrity import (
    find_integrity_violations,
    build_integrity_report,
)
from kickstand.plans.quality.model_tests import MODEL_TESTS, run_model_tests
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import ArchiveLines
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import SOURCE_TABLE_SPECS, TASKS, TRIPS


def model_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every not-null, uniqueness and accepted-values test on the models.

    The report has one row per declared test. Violating values are written to a separate table.
    """
    data = Tables(spark, data_dir)
    return run_model_tests(data.trial_warehouse(), _build_models(data))


def model_test_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail model tests, with their row counts."""
    return find_violations(_build_models(Tables(spark, data_dir)), MODEL_TESTS)


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the row constraint and referential integrity checks.

    Unlike a database, file storage does not enforce constraints on write, so they are audited.
    """
    data = Tables(spark, data_dir)
    return build_integrity_report(
        find_integrity_violations(
            data.stations, data.snapshots, data.tasks, data.outbox
        )
    )


def warehouse_checked_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports and raw rows into a new warehouse and count stored and rejected rows.

    The six table exports are loaded first, then the raw trip lines and task requests. Rejected rows
    are quarantined with the constraint they violate, and the tables are registered as SQL views.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()

    def import_table(layout: TableSpec) -> DataFrame:
        import_checked(warehouse, layout, data.read(layout.name), "exports")
        if layout is TRIPS:
            rides_df = ArchiveLines(data.trip_lines).rides()
            timestamped_df = rides_df.withColumn("loaded_at", current_timestamp())
            import_checked(warehouse, layout, timestamped_df, "trip_lines")
        if layout is TASKS:
            tasks_df = _to_pending_tasks(
                data.task_requests, warehouse.table(TASKS).greatest("id")
            )
            import_checked(warehouse, layout, tasks_df, "requests")
        return count_import_outcomes(warehouse, layout)

    count_dfs = run_concurrently(
        spark, *[partial(import_table, layout) for layout in SOURCE_TABLE_SPECS]
    )
    register_warehouse_views(warehouse)
    return reduce(DataFrame.union, count_dfs)


def _to_pending_tasks(requests_df: DataFrame, last_id: int) -> DataFrame:
    numbered_df = with_global_row_number(requests_df, ["received_at", "request_id"])
    tasks_df = numbered_df.withColumns(
        {"id": col("position") + last_id, "status": lit("pending")}
    )
    return tasks_df.withColumnRenamed("received_at", "created_at")


def _build_models(data: Tables) -> dict[str, DataFrame]:
    staging_models = build_staging_models(data.trips, data.snapshots, data.weather)
    return {
        **staging_models,
        DEMAND_LAYOUT.name: build_demand_mart(data.trips, data.weather),
    }
