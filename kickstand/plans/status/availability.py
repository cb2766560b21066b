"""Availability metrics: when and for how long stations were empty, full or closed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from kickstand.functions.clock import (
    CITY_ZONE,
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    iso_weekday,
    utc_date,
    to_local_time,
)
from kickstand.operators.sequences import merge_disjoint_spans
from kickstand.operators.temporal import SLICE_MICROS
from kickstand.plans.stations.dimension import current_stations, region_label
from kickstand.plans.status.timeline import (
    with_validity_spans,
    is_empty,
    is_full,
    split_spans,
)

TIMELINE_INTERVAL = 15 * MINUTE


def find_dockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Return each continuous period in which a station was 'empty' or 'full' (its `kind`)."""
    kinds = array(when(is_empty(), "empty"), when(is_full(), "full"))
    spans = with_validity_spans(snapshots).select(
        "station_id",
        explode(kinds).alias("kind"),
        "start",
        "end",
        lit(1).alias("reports"),
    )
    merged = merge_disjoint_spans(
        spans.dropna(subset="kind"),
        ["station_id", "kind"],
        0,
        SLICE_MICROS,
        {"reports": F.sum},
    )
    return merged.select(
        "station_id",
        "kind",
        timestamp_micros("start").alias("started_at"),
        timestamp_micros("end").alias("ended_at"),
        (_span_duration() / SECOND).alias("duration_seconds"),
        "reports",
    )


def compute_daily_availability(snapshots: DataFrame) -> DataFrame:
    """Compute known, closed, empty and full seconds and mean bikes per station and UTC day."""

    def sum_seconds_where(condition: Column) -> Column:
        return F.sum(when(condition, _span_duration()).otherwise(0)) / SECOND

    daily_spans = split_spans(with_validity_spans(snapshots), DAY)
    weighted_bike_sum = F.sum(
        col("num_bikes_available").cast("double") * _span_duration()
    )
    obs_date = utc_date(timestamp_micros("period")).alias("obs_date")
    return daily_spans.groupBy("station_id", obs_date).agg(
        sum_seconds_where(lit(True)).alias("known_seconds"),
        sum_seconds_where(~(col("is_installed") & col("is_renting"))).alias(
            "closed_seconds"
        ),
        sum_seconds_where(is_empty()).alias("empty_seconds"),
        sum_seconds_where(is_full()).alias("full_seconds"),
        (weighted_bike_sum / F.sum(_span_duration())).alias("avg_bikes"),
    )


def build_regional_timeline(
    snapshots: DataFrame, stations: DataFrame, interval: int = TIMELINE_INTERVAL
) -> DataFrame:
    """Sample each region's stock every `interval`, using installed stations with a known state."""
    interval_spans = split_spans(
        with_validity_spans(snapshots).filter("is_installed"), interval
    )
    # This leaves at most one row per station and tick, so busy stations cannot skew the join.
    samples = interval_spans.filter(col("start") == col("period"))
    station_regions = current_stations(stations).select("station_id", "region_id")
    samples_with_region = samples.join(station_regions, "station_id", "left")
    return samples_with_region.groupBy(
        timestamp_micros("period").alias("tick"), region_label()
    ).agg(
        count("*").alias("station_count"),
        F.sum("num_bikes_available").alias("bikes"),
        F.sum("num_ebikes_available").alias("ebikes"),
        F.sum("num_docks_available").alias("docks"),
        count_if(col("num_bikes_available") <= 0).alias("empty_stations"),
        count_if(col("num_docks_available") <= 0).alias("full_stations"),
    )


def estimate_lost_departures(
    dockouts: DataFrame,
    weekly_profile: DataFrame,
    stations: DataFrame,
    time_zone: str = CITY_ZONE,
) -> DataFrame:
    """Estimate the departures each station lost while empty, based on its average demand."""
    empty_spans = dockouts.filter(col("kind") == "empty").withColumns(
        {"start": unix_micros("started_at"), "end": unix_micros("ended_at")}
    )
    local_start = to_local_time(timestamp_micros("start"), time_zone)
    slot_cols = [
        iso_weekday(local_start).alias("weekday"),
        hour(local_start).alias("hour_of_day"),
    ]
    slot_totals = (
        split_spans(empty_spans, HOUR)
        .groupBy("station_id", *slot_cols)
        .agg(
            count_if(col("start") == unix_micros("started_at")).alias("episodes"),
            F.sum(_span_duration()).alias("empty_time"),
        )
    )
    short_names = current_stations(stations).select("station_id", "short_name")
    with_short_name = slot_totals.join(short_names, "station_id", "left")
    avg_demand = weekly_profile.withColumnRenamed("station_id", "short_name")
    with_demand = with_short_name.join(
        avg_demand, ["short_name", "weekday", "hour_of_day"], "left"
    )
    return with_demand.groupBy("station_id").agg(
        F.sum("episodes").alias("episodes"),
        (F.sum("empty_time") / SECOND).alias("empty_seconds"),
        F.sum(col("empty_time") / HOUR * zeroifnull("avg_departures")).alias(
            "lost_departures"
        ),
    )


def _span_duration() -> Column:
    return col("end") - col("start")
