"""The batch pipeline. Every step is idempotent, so an interrupted run can simply be rerun."""

import logging
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, when

from kickstand.months import Month
from kickstand.parallel import run_concurrently
from kickstand.plans.demand.mart import DEMAND_LAYOUT, rebuild_mart
from kickstand.plans.demand.staging import build_staging_models
from kickstand.plans.quality.model_tests import run_model_tests
from kickstand.plans.trips.loading import LoadReport, load_months, publish_months
from kickstand.plans.weather.backfill import backfill_weather, count_entries_per_batch
from kickstand.sources.trip_files import TripArchives
from kickstand.storage.lake import TripLake
from kickstand.storage.warehouse import SNAPSHOTS, TRIPS, WEATHER, Warehouse

log = logging.getLogger(__name__)


class MonthReport(NamedTuple):
    """Row counts for one month's run; `trips_after` grows by `loaded` minus `deleted`."""

    run_year: int
    run_month: int
    cleaned: int
    set_aside: int
    loaded: int
    deleted: int
    trips_after: int
    weather_rows: int


class BatchFlow:
    """Ingests trip archives (via the lake) and weather API responses into a warehouse."""

    def __init__(
        self,
        archives: TripArchives,
        weather_fetches: DataFrame,
        lake: TripLake,
        warehouse: Warehouse,
    ):
        self.archives = archives
        self.weather_fetches = weather_fetches
        self.lake = lake
        self.warehouse = warehouse

    @cached_property
    def archive_months(self) -> list[Month]:
        return self.archives.months()

    def clean_trips(self, month: Month) -> int:
        """Publish the month's archive, if any, to the lake and return the written ride count."""
        if month not in self.archive_months:
            return 0
        return publish_months(self.archives, self.lake, [month])[month]

    def load_trips(self, month: Month) -> LoadReport:
        """Load a published month from the lake into the trips table."""
        return load_months(self.lake, self.warehouse, [month])

    def load_weather(self, months: Sequence[Month]) -> list[int]:
        """Upsert each month's weather responses in order, using a single write.

        Returns the number of entries applied for each month.
        """
        month_filters = [month.matches("fetch_year", "fetch_month") for month in months]
        fetches = self.weather_fetches.filter(reduce(or_, month_filters, lit(False)))
        if len(months) <= 1:
            return [backfill_weather(self.warehouse, fetches) for _ in months]
        batch_ids = array(
            *(
                when(month_filter, batch_id)
                for batch_id, month_filter in enumerate(month_filters)
            )
        )
        fetches = fetches.withColumn("turn", explode(batch_ids)).dropna(subset="turn")
        backfill_weather(self.warehouse, fetches, "turn")
        applied_counts = count_entries_per_batch(fetches, "turn")
        return [applied_counts.get(batch_id, 0) for batch_id in range(len(months))]

    def ingest_months(self, months: Sequence[Month]) -> list[MonthReport]:
        """Clean trips, load trips and load weather for each month in order, and report the counts.

        Trips and weather are written to different tables, so their steps run concurrently and a
        failure in one does not block the other.
        """
        for month in months:
            month.check()
        trip_counts, weather_counts = run_concurrently(
            self.warehouse.spark,
            lambda: self._ingest_trips(months),
            lambda: self.load_weather(months),
        )
        reports = [
            MonthReport(*month, *counts, weather_rows)
            for month, counts, weather_rows in zip(months, trip_counts, weather_counts)
        ]
        for report in reports:
            log.info("%s", report)
        return reports

    def ingest_everything(self) -> None:
        """Load all trip archives and weather responses, rewriting each affected partition once."""

        def ingest_trips() -> None:
            publish_months(self.archives, self.lake, self.archive_months)
            load_months(self.lake, self.warehouse, self.archive_months)

        run_concurrently(
            self.warehouse.spark,
            ingest_trips,
            lambda: backfill_weather(self.warehouse, self.weather_fetches),
        )

    def refresh_demand(self) -> DataFrame:
        """Load all sources, rebuild the mart, run the model tests and return the test report."""
        self.ingest_everything()
        rebuild_mart(self.warehouse)
        return check_models(self.warehouse)

    def _ingest_trips(self, months: Sequence[Month]) -> list[tuple[int, ...]]:
        total_trips = self.warehouse.read(TRIPS).count()
        monthly_counts = []
        for month in months:
            cleaned_count = self.clean_trips(month)
            load_report = (
                self.load_trips(month) if month in self.archive_months else LoadReport()
            )
            total_trips += load_report.loaded - load_report.deleted
            monthly_counts.append((cleaned_count, *load_report, total_trips))
        return monthly_counts


def check_models(warehouse: Warehouse) -> DataFrame:
    """Test the warehouse's staging models and stored mart, and return the persisted report.

    Tests for a table that was never written are skipped and have a null `passed` value.
    """
    tables = [
        warehouse.table(spec) for spec in (TRIPS, SNAPSHOTS, WEATHER, DEMAND_LAYOUT)
    ]
    *sources, mart = (table.read() for table in tables)
    models = {**build_staging_models(*sources), DEMAND_LAYOUT.name: mart}
    missing_models = [name for name, table in zip(models, tables) if not table.exists()]
    return run_model_tests(warehouse, models, missing_models)
