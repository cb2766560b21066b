"""Row-level, open-version uniqueness and referential integrity checks for warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, least, lit, try_multiply, unix_micros

from kickstand.functions.clock import SECOND
from kickstand.operators.checks import (
    relationship,
    satisfies,
    find_violations,
    summarize_checks,
    unique,
)
from kickstand.schemas import COUNT_COLUMNS, TASK_ACTIONS, TASK_CREATED, TASK_STATUSES


def _matches_observed_at(seconds: Column) -> Column:
    return try_multiply(seconds, lit(SECOND)).eqNullSafe(unix_micros("observed_at"))


INTEGRITY_CHECKS = (
    satisfies(
        "stations", "id", "version_range", lambda _: col("valid_to") > col("valid_from")
    ),
    unique("open_stations", "station_id", "several_open_rows"),
    unique("open_stations", "short_name", "shared_short_name"),
    satisfies("snapshots", "last_reported", "snapshot_time", _matches_observed_at),
    satisfies(
        "snapshots",
        "station_id",
        "snapshot_negative",
        lambda _: least(*COUNT_COLUMNS) >= 0,
    ),
    relationship(
        "snapshots",
        "station_id",
        "snapshot_unknown_station",
        ("stations", "station_id"),
    ),
    relationship(
        "tasks", "station_id", "task_unknown_station", ("stations", "station_id")
    ),
    satisfies(
        "tasks", "action", "task_action", lambda action: action.isin(*TASK_ACTIONS)
    ),
    satisfies(
        "tasks", "bike_count", "task_bike_count", lambda bike_count: bike_count > 0
    ),
    satisfies(
        "tasks", "status", "task_status", lambda status: status.isin(*TASK_STATUSES)
    ),
    relationship(
        "tasks", "id", "task_without_event", ("creation_events", "aggregate_id")
    ),
)


def find_integrity_violations(
    stations_df: DataFrame,
    snapshots_df: DataFrame,
    tasks_df: DataFrame,
    outbox_df: DataFrame,
) -> DataFrame:
    """Return the values that violate each integrity check, with their row counts."""
    models = {
        "stations": stations_df,
        "open_stations": stations_df.filter(isnull("valid_to")),
        "snapshots": snapshots_df,
        "tasks": tasks_df,
        "creation_events": outbox_df.filter(col("event_type") == TASK_CREATED),
    }
    return find_violations(models, INTEGRITY_CHECKS)


def build_integrity_report(violations_df: DataFrame) -> DataFrame:
    """Return one row per integrity check, including those that passed."""
    report_df = summarize_checks(violations_df, INTEGRITY_CHECKS)
    return report_df.select(col("test_name").alias("check_name"), "failures", "passed")
