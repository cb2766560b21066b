"""Data quality tests that the staging models and the mart must pass after every refresh."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kickstand.operators.checks import (
    accepted_values,
    not_null,
    find_violations,
    summarize_checks,
    unique,
)
from kickstand.schemas import BIKE_TYPES, RIDER_TYPES
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TESTS = (
    unique("stg_trips", "ride_id"),
    not_null("stg_trips", "ride_id"),
    not_null("stg_trips", "started_at"),
    not_null("stg_trips", "ended_at"),
    not_null("stg_trips", "rideable_type"),
    accepted_values("stg_trips", "rideable_type", BIKE_TYPES),
    not_null("stg_trips", "member_casual"),
    accepted_values("stg_trips", "member_casual", RIDER_TYPES),
    not_null("stg_station_status_snapshots", "station_id"),
    not_null("stg_station_status_snapshots", "observed_at"),
    unique("stg_weather_hourly", "observed_at"),
    not_null("stg_weather_hourly", "observed_at"),
    not_null("station_hourly_demand", "station_id"),
    not_null("station_hourly_demand", "hour"),
    not_null("station_hourly_demand", "departures"),
    not_null("station_hourly_demand", "arrivals"),
)

_TEST_KEY_SCHEMA = "model string, column_name string, test_name string"
TEST_REPORT_LAYOUT = TableSpec(
    "model_test_report",
    f"{_TEST_KEY_SCHEMA}, failures bigint, failing_rows bigint, passed boolean",
    ("model", "column_name", "test_name"),
)
TEST_VIOLATIONS_LAYOUT = TableSpec(
    "model_test_offenders",
    f"{_TEST_KEY_SCHEMA}, value string, row_count bigint",
    (*TEST_REPORT_LAYOUT.key, "value"),
)


def run_model_tests(
    warehouse: Warehouse,
    models: dict[str, DataFrame],
    missing_models: Sequence[str] = (),
) -> DataFrame:
    """Run the model tests, write the violations and the report, and return the report.

    Failing rows are not removed from the models. `passed` is null for tests of `missing_models`.
    """
    warehouse.table(TEST_VIOLATIONS_LAYOUT).overwrite(
        find_violations(models, MODEL_TESTS)
    )
    results_df = summarize_checks(warehouse.read(TEST_VIOLATIONS_LAYOUT), MODEL_TESTS)
    passed = when(~col("model").isin(list(missing_models)), col("passed"))
    warehouse.table(TEST_REPORT_LAYOUT).overwrite(
        results_df.withColumn("passed", passed)
    )
    report_df = warehouse.read(TEST_REPORT_LAYOUT)
    for model in missing_models:
        log.warning("%s was not tested, because its table does not exist", model)
    for failure in report_df.filter(~col("passed")).collect():
        log.warning(
            "%s fails on %d rows of %s.%s",
            failure.test_name,
            failure.failing_rows,
            failure.model,
            failure.column_name,
        )
    return report_df
