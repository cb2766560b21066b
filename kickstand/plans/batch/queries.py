"""Queries that run the batch pipeline from a data directory into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.months import collect_distinct_months
from kickstand.operators.frames import create_literal_df
from kickstand.plans.batch.flow import BatchFlow
from kickstand.plans.demand.incremental import refresh_mart
from kickstand.plans.demand.mart import DEMAND_LAYOUT, rebuild_mart
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import ArchiveLines
from kickstand.storage.lake import TripLake
from kickstand.storage.warehouse import TRIPS, WEATHER

_MONTH_REPORT_SCHEMA = """
    run_year int, run_month int, cleaned bigint, set_aside bigint, loaded bigint, deleted bigint,
    trips_after bigint, weather_rows bigint"""


def monthly_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each month that has trips or weather, oldest first, and return each run's counts.

    Months that are not valid archive months are skipped and produce no row.
    """
    flow = _build_scratch_flow(Tables(spark, data_dir))
    months = {
        *flow.archive_months,
        *collect_distinct_months(flow.weather_fetches, "fetch_year", "fetch_month"),
    }
    reports = flow.ingest_months([month for month in sorted(months) if month.is_valid])
    return create_literal_df(spark, reports, _MONTH_REPORT_SCHEMA)


def raw_to_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and return the demand mart from raw trip files and weather responses.

    Model test failures are reported and stored, but do not remove any rows.
    """
    flow = _build_scratch_flow(Tables(spark, data_dir))
    flow.refresh_demand()
    return flow.warehouse.read(DEMAND_LAYOUT)


def demand_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring a stored mart up to date after new loads.

    Each row holds the new values for one station and hour, or nulls for a delete. A ride that is
    republished unchanged produces no row, but a weather revision alone does.
    """
    flow = _build_scratch_flow(Tables(spark, data_dir))
    rebuild_mart(flow.warehouse)
    flow.ingest_everything()
    return refresh_mart(flow.warehouse)


def _build_scratch_flow(data: Tables) -> BatchFlow:
    warehouse = data.trial_warehouse(TRIPS, WEATHER)
    lake = TripLake(data.spark, warehouse.path("lake"))
    return BatchFlow(
        ArchiveLines(data.trip_lines), data.weather_fetches, lake, warehouse
    )
