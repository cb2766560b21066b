"""Forecast when stations run out of bikes or docks, using the last 30 minutes' drain rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from kickstand.functions.clock import MINUTE, floor_timestamp
from kickstand.functions.geo import place
from kickstand.operators.ranking import with_global_row_number, top_n_rows
from kickstand.plans.stations.dimension import current_stations
from kickstand.plans.status.timeline import count_decrease
from kickstand.schemas import FLAG_COLUMNS
from kickstand.storage.snapshots import SnapshotHistory

DRAIN_MINUTES = 30
DRAIN_WINDOW = DRAIN_MINUTES * MINUTE
URGENT_MINUTES = 30
HORIZON_MINUTES = 60

# Sort key for at-risk stations, most urgent first.
URGENCY_ORDER = ("urgency", "station_id")

_STOCK_COLUMNS = {"bikes": "num_bikes_available", "docks": "num_docks_available"}


def compute_station_outlook(history: SnapshotHistory, now: int) -> DataFrame:
    """Return the latest state and recent losses of each station that reported in the drain window.

    Includes `observed_at`, the flags, `bikes_now`, `docks_now`, `bikes_lost` and `docks_lost`.
    Losses count only decreases, since arrivals cannot be relied on. The window has no upper bound,
    to allow for clock skew. It is pre-aggregated by time bucket and then merged per station.
    """
    recent_df = history.between(now - DRAIN_WINDOW + 1)
    segments_df = recent_df.withColumn(
        "slice", floor_timestamp("observed_at", 10 * MINUTE)
    )
    for stock, count_col in _STOCK_COLUMNS.items():
        segments_df = segments_df.withColumns(
            {
                f"{stock}_first": col(count_col),
                f"{stock}_now": col(count_col),
                f"{stock}_lost": lit(0),
            }
        )
    merged_df = _merge_segments(
        _merge_segments(segments_df, ["station_id", "slice"]), ["station_id"]
    )
    return merged_df.drop(*[f"{stock}_first" for stock in _STOCK_COLUMNS])


def _merge_segments(segments_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive report segments per key, including decreases across segment boundaries."""
    window = Window.partitionBy(*keys).orderBy("observed_at")
    aggregates = [F.max("observed_at").alias("observed_at")]
    aggregates += [max_by(flag, "observed_at").alias(flag) for flag in FLAG_COLUMNS]
    losses = {}
    for stock in _STOCK_COLUMNS:
        first_col = f"{stock}_first"
        last_col = f"{stock}_now"
        lost_col = f"{stock}_lost"
        losses[lost_col] = col(lost_col) + count_decrease(
            lag(last_col).over(window), col(first_col)
        )
        aggregates += [
            min_by(first_col, "observed_at").alias(first_col),
            max_by(last_col, "observed_at").alias(last_col),
            F.sum(lost_col).alias(lost_col),
        ]
    return segments_df.withColumns(losses).groupBy(*keys).agg(*aggregates)


def minutes_left(stock: str) -> Column:
    """Return the minutes until 'bikes' or 'docks' run out, or null if the drain rate is zero."""
    return try_divide(col(f"{stock}_now") * float(DRAIN_MINUTES), f"{stock}_lost")


def _windows_to_depletion(stock: str) -> Column:
    """Return a sort key for `minutes_left`, precise enough to distinguish any two ratios."""
    available = col(f"{stock}_now").cast("decimal(38, 28)")
    lost = col(f"{stock}_lost").cast("decimal(19, 0)")
    return try_divide(available, lost)


def rank_by_depletion_time(
    outlook_df: DataFrame, stock: str, output_col: str, limit: int = 50
) -> DataFrame:
    """Return the stations that run out of 'bikes' or 'docks' soonest; zero drain sorts last."""
    lost = col(f"{stock}_lost")
    ranked_df = top_n_rows(
        outlook_df, [_windows_to_depletion(stock).asc_nulls_last(), "station_id"], limit
    )
    return ranked_df.select(
        "position",
        "station_id",
        f"{stock}_now",
        when(lost > 0, -lost / DRAIN_MINUTES).alias("drain_per_min"),
        minutes_left(stock).alias(output_col),
    )


def assess_station_risk(outlook_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Add `name`, `region_id`, `place` and risk columns to the outlook of current, installed stations.

    `risk` is 'empty' or 'full', whichever occurs first within the horizon. If neither does, `risk`,
    `minutes_left` and `urgency` are null. A depleted stock is at risk even with zero drain.
    """

    def forecast_risk(risk: str, stock: str, in_service_col: str) -> Column:
        available = col(f"{stock}_now").cast("bigint")
        lost = col(f"{stock}_lost")
        forecast = struct(
            when(available <= 0, 0)
            .otherwise(_windows_to_depletion(stock))
            .alias("urgency"),
            lit(risk).alias("risk"),
            when(available <= 0, 0.0)
            .otherwise(minutes_left(stock))
            .alias("minutes_left"),
        )
        is_within_horizon = available * DRAIN_MINUTES <= lost * HORIZON_MINUTES
        return when(col(in_service_col) & is_within_horizon, forecast)

    earliest_risk = least(
        forecast_risk("empty", "bikes", "is_renting"),
        forecast_risk("full", "docks", "is_returning"),
    )
    current_stations_df = current_stations(stations_df).select(
        "station_id", "name", "region_id", place().alias("place")
    )
    installed_df = outlook_df.filter("is_installed").join(
        current_stations_df, "station_id"
    )
    return installed_df.select("*", inline(array(earliest_risk)))


def rank_at_risk_stations(risk_df: DataFrame) -> DataFrame:
    """Rank all at-risk stations, most urgent first."""
    is_urgent = col("minutes_left") <= URGENT_MINUTES
    return with_global_row_number(
        risk_df.filter(isnotnull("risk")), URGENCY_ORDER
    ).select(
        "position",
        "station_id",
        "name",
        "region_id",
        "risk",
        "bikes_now",
        "docks_now",
        "minutes_left",
        when(is_urgent, URGENT_MINUTES)
        .otherwise(HORIZON_MINUTES)
        .alias("horizon_minutes"),
    )
