"""Incremental views maintained by the status consumer. Batches update only the affected days.

Views with many rows per station and day are clustered by time, so within a daily partition a batch
rewrites only the files that contain the affected hours or windows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    some,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from kickstand.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_div,
    floor_timestamp,
    floor_to_multiple,
)
from kickstand.operators.sequences import merge_disjoint_spans, merge_spans
from kickstand.operators.temporal import SLICE_MICROS
from kickstand.plans.rebalancing.risk import DRAIN_WINDOW, minutes_left
from kickstand.plans.stations.dimension import region_label, with_station_version
from kickstand.plans.status.rollup import HOURLY_ROLLUP_LAYOUT, aggregate_hourly
from kickstand.plans.status.timeline import (
    MAX_REPORT_GAP,
    count_decrease,
    bucket_by_time,
    is_empty,
    is_full,
)
from kickstand.scratch import materialize
from kickstand.storage.table import TableSpec, Table
from kickstand.storage.warehouse import partition_by_day
from kickstand.streaming.status_consumer import ViewUpdate, StatusBatch, IncrementalView

ALERT_SLIDE_INTERVAL = 5 * MINUTE
REGION_WINDOW = 10 * MINUTE

# Maps each ingest rate column to the outcome it counts.
_INGEST_COUNTERS = {
    "attempted": "ok",
    "inserted": "inserted",
    "tombstones": "tombstone",
    "rejected": "bad",
}
_REPORT_AGGREGATIONS = {"reports": F.sum}

INGEST_RATE = TableSpec(
    "status_ingest_rate",
    "minute_start timestamp, attempted bigint, inserted bigint, tombstones bigint, rejected bigint",
    ("minute_start",),
    partition_by_day("minute_start"),
)
ALERTS = TableSpec(
    "dockout_alerts",
    """station_id string, window_end timestamp, bikes_now int, bikes_lost bigint,
    minutes_to_empty double""",
    ("window_end", "station_id"),
    partition_by_day("window_end"),
    clustered=True,
)
# Stored sessions are split at midnight, so a report affects only its own daily partition.
SESSIONS = TableSpec(
    "reporting_sessions",
    "station_id string, first_at timestamp, last_at timestamp, reports bigint",
    ("station_id", "first_at"),
    partition_by_day("last_at"),
)
REGION_DOCKOUTS = TableSpec(
    "region_dockouts",
    """region_id string, window_start timestamp, reports bigint, station_count bigint,
    empty_stations bigint, full_stations bigint""",
    ("region_id", "window_start"),
    partition_by_day("window_start"),
)


def hourly_rollup() -> IncrementalView:
    """Build the hourly per-station rollup view. Late reports merge into their event-time hour."""

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        hours_df = batch.fresh.select(
            floor_timestamp("observed_at", HOUR).alias("hour")
        )
        existing_df = table.read_files_with(hours_df.distinct())
        return ViewUpdate(aggregate_hourly(batch.fresh, existing_df), existing_df)

    return IncrementalView(HOURLY_ROLLUP_LAYOUT, compute_update)


def build_ingest_rate_view() -> IncrementalView:
    """Build a view of per-minute message counts by outcome, plus the number of rows inserted."""

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        inserted_df = batch.fresh.select("ingested_at", lit("inserted"))
        events_df = batch.deliveries.select("logged_at", "outcome").union(inserted_df)
        indicator_cols = [
            (col("outcome") == outcome).cast("bigint").alias(name)
            for name, outcome in _INGEST_COUNTERS.items()
        ]
        increments_df = events_df.select(
            floor_timestamp("logged_at", MINUTE).alias("minute_start"), *indicator_cols
        )
        existing_df = table.read(table.partitions_of(increments_df))
        by_minute = existing_df.unionByName(increments_df).groupBy("minute_start")
        return ViewUpdate(
            by_minute.agg(*[F.sum(name).alias(name) for name in _INGEST_COUNTERS]),
            existing_df,
        )

    return IncrementalView(INGEST_RATE, compute_update, starts_from_stored=False)


def dockout_alerts() -> IncrementalView:
    """Build a view of stations projected to empty within 30 minutes at their current drain rate.

    The rate is measured over 30-minute windows that slide every five minutes. Windows containing a
    new report are recomputed, which may raise or retract an alert.
    """

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        stored_reports_df = batch.known.around(
            batch.fresh, "observed_at", DRAIN_WINDOW, DRAIN_WINDOW
        )
        new_reports_df = batch.fresh.withColumn("is_fresh", lit(True))
        recomputed_df = _aggregate_drain_windows(
            new_reports_df.union(stored_reports_df.withColumn("is_fresh", lit(False)))
        )
        is_at_risk = (col("bikes_lost") > 0) & (col("bikes_lost") >= col("bikes_now"))
        alerts_df = recomputed_df.filter(is_at_risk).withColumn(
            "minutes_to_empty", minutes_left("bikes")
        )

        window_ends_df = batch.fresh.select(
            _explode_window_ends(unix_micros("observed_at")).alias("end")
        )
        windows_df = window_ends_df.distinct().select(
            timestamp_micros("end").alias("window_end")
        )
        existing_df = table.read_files_with(windows_df)
        unchanged_df = existing_df.join(recomputed_df, list(ALERTS.key), "left_anti")
        return ViewUpdate(unchanged_df.unionByName(alerts_df), existing_df)

    return IncrementalView(ALERTS, compute_update)


def _explode_window_ends(event_micros: Column) -> Column:
    """Explode a timestamp into the end of each sliding window containing it, in microseconds."""
    first_end = (
        floor_to_multiple(event_micros, ALERT_SLIDE_INTERVAL) + ALERT_SLIDE_INTERVAL
    )
    return explode(
        sequence(first_end, event_micros + DRAIN_WINDOW, lit(ALERT_SLIDE_INTERVAL))
    )


def _aggregate_drain_windows(reports_df: DataFrame) -> DataFrame:
    """Compute `bikes_now` and `bikes_lost` per station for sliding windows with a new report."""
    bucketed_df, bucket_window = bucket_by_time(reports_df, look_back=DRAIN_WINDOW)
    bikes = col("num_bikes_available")
    window_end = col("end")
    lag_cols = {
        "since": lag("at").over(bucket_window),
        "fall": count_decrease(lag(bikes).over(bucket_window), bikes),
    }
    decrease_in_window = when(
        col("since") >= window_end - DRAIN_WINDOW, col("fall")
    ).otherwise(0)
    return (
        bucketed_df.withColumns(lag_cols)
        .withColumn("end", _explode_window_ends(col("at")))
        .filter(floor_div(window_end, SLICE_MICROS) == col("slice"))
        .groupBy("station_id", "slice", "end")
        .agg(
            max_by(bikes, "at").alias("bikes_now"),
            F.sum(decrease_in_window).alias("bikes_lost"),
            some("is_fresh").alias("is_revised"),
        )
        .filter("is_revised")
        .select(
            "station_id",
            timestamp_micros(window_end).alias("window_end"),
            "bikes_now",
            "bikes_lost",
        )
    )


def build_reporting_sessions_view() -> IncrementalView:
    """Build a view of reporting sessions per station. A late report may extend or merge them."""
    group_keys = ["station_id", "day"]

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        observed_at = col("observed_at")
        point_sessions_df = batch.fresh.withColumns(
            {"first_at": observed_at, "last_at": observed_at, "reports": lit(1)}
        )
        existing_df = table.read(table.partitions_of(point_sessions_df))
        new_spans_df = merge_disjoint_spans(
            _sessions_to_spans(point_sessions_df),
            group_keys,
            MAX_REPORT_GAP,
            SLICE_MICROS,
            _REPORT_AGGREGATIONS,
        )
        # Sessions are over 20 minutes apart, so a station has at most 72 stored and 72 new per day.
        spans_df = _sessions_to_spans(existing_df).unionByName(new_spans_df)
        return ViewUpdate(
            _spans_to_sessions(
                merge_spans(spans_df, group_keys, MAX_REPORT_GAP, _REPORT_AGGREGATIONS)
            ),
            existing_df,
        )

    return IncrementalView(SESSIONS, compute_update)


def merge_sessions_with_gaps(daily_sessions_df: DataFrame) -> DataFrame:
    """Merge sessions split at midnight and add the gap in seconds to the station's next session."""
    sessions_df = _spans_to_sessions(
        merge_spans(
            _sessions_to_spans(daily_sessions_df),
            ["station_id"],
            MAX_REPORT_GAP,
            _REPORT_AGGREGATIONS,
        )
    )
    next_start = lead("first_at").over(
        Window.partitionBy("station_id").orderBy("first_at")
    )
    gap_seconds = unix_seconds(next_start) - unix_seconds("last_at")
    return sessions_df.withColumn("silent_seconds", gap_seconds)


def _sessions_to_spans(sessions_df: DataFrame) -> DataFrame:
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    day = floor_div(start, DAY).alias("day")
    return sessions_df.select(
        "station_id", day, start.alias("start"), end.alias("end"), "reports"
    )


def _spans_to_sessions(spans_df: DataFrame) -> DataFrame:
    first_at = timestamp_micros("start")
    last_at = timestamp_micros("end")
    return spans_df.select(
        "station_id", first_at.alias("first_at"), last_at.alias("last_at"), "reports"
    )


def build_region_dockouts_view(stations_table: Table) -> IncrementalView:
    """Build a view that counts empty and full stations per region and ten-minute window.

    The station dimension is reloaded for every batch, so a refresh takes effect without a restart.
    """
    window_start = floor_timestamp("observed_at", REGION_WINDOW).alias("window_start")

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        windows_df = materialize(batch.fresh.select(window_start).distinct())
        candidates_df = batch.known.around(
            windows_df, "window_start", after=REGION_WINDOW
        )
        stored_reports_df = candidates_df.select("*", window_start).join(
            windows_df, "window_start", "left_semi"
        )
        reports_df = batch.fresh.select("*", window_start).unionByName(
            stored_reports_df
        )
        existing_df = table.read(table.partitions_of(windows_df))
        unchanged_df = existing_df.join(windows_df, "window_start", "left_anti")
        return ViewUpdate(
            unchanged_df.unionByName(
                _aggregate_region_windows(reports_df, stations_table.read())
            ),
            existing_df,
        )

    return IncrementalView(REGION_DOCKOUTS, compute_update)


def _aggregate_region_windows(
    reports_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    states_df = reports_df.select(
        "station_id",
        "observed_at",
        "window_start",
        is_empty().alias("empty"),
        is_full().alias("full"),
    )
    per_station_df = (
        with_station_version(states_df, stations_df, ["region_id"])
        .groupBy(region_label("version.region_id"), "window_start", "station_id")
        .agg(
            count("*").alias("reports"),
            some("empty").alias("empty"),
            some("full").alias("full"),
        )
    )
    return per_station_df.groupBy(*REGION_DOCKOUTS.key).agg(
        F.sum("reports").alias("reports"),
        count("*").alias("station_count"),
        count_if("empty").alias("empty_stations"),
        count_if("full").alias("full_stations"),
    )
