"""Ride volume, duration and concurrency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kickstand.functions.clock import (
    HOUR,
    MINUTE,
    duration_seconds,
    floor_to_multiple,
    month_start,
    micros_to_local,
    local_to_micros,
)
from kickstand.operators.quantiles import approx_quantiles
from kickstand.operators.ranking import with_global_running_total
from kickstand.operators.sequences import cumulative_frame


def summarize_months(trips: DataFrame) -> DataFrame:
    """Aggregate rides by month, bike type and rider type.

    The average duration covers docked rides only, since undocked rides have no valid duration.
    """
    is_docked = isnotnull("end_station_id")
    docked_seconds = when(is_docked, duration_seconds("started_at", "ended_at"))
    grouped = trips.groupBy(
        month_start("started_at").alias("ride_month"), "rideable_type", "member_casual"
    )
    return grouped.agg(
        count("*").alias("rides"),
        count_if(~is_docked).alias("undocked"),
        (count_if(~is_docked) / count("*")).alias("undocked_share"),
        count_if(col("start_station_id") == col("end_station_id")).alias("round_trips"),
        avg(docked_seconds).alias("avg_docked_seconds"),
    )


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate duration quantiles of docked rides by bike type, rider type and start hour."""
    docked_trips = trips.filter(isnotnull("end_station_id")).withColumns(
        {
            "hour_of_day": hour("started_at"),
            "seconds": duration_seconds("started_at", "ended_at"),
        }
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return docked_trips.groupBy("rideable_type", "member_casual", "hour_of_day").agg(
        count("*").alias("rides"), *approx_quantiles("seconds", quantiles)
    )


def count_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return the initial and peak number of concurrent rides for each hour in which a ride starts.

    Concurrency is a running total over the whole network. It is computed within each minute
    first, then offset by the cumulative net change of all earlier minutes.
    """
    minute_deltas = _compute_concurrency_deltas(
        trips.filter(col("ended_at") > col("started_at"))
    )
    running_totals = with_global_running_total(
        minute_deltas, ["minute"], col("change"), "in_use_after"
    )
    in_use_before = col("in_use_after") - col("change")
    peak = in_use_before + col("rise")
    hourly_stats = running_totals.groupBy(
        floor_to_multiple("minute", HOUR).alias("hour")
    ).agg(
        F.sum("started").alias("started"),
        min_by(in_use_before + col("on_the_hour"), "minute").alias("in_use_at_start"),
        F.max(peak).alias("peak"),
        max_by("peak_at", struct(peak, -col("minute"))).alias("peak_at"),
    )
    peak_exceeds_start = col("peak") > col("in_use_at_start")
    peak_at = when(peak_exceeds_start, col("peak_at")).otherwise(col("hour"))
    return hourly_stats.filter(col("started") > 0).select(
        micros_to_local("hour").alias("hour"),
        "started",
        "in_use_at_start",
        greatest("peak", "in_use_at_start").alias("peak_in_use"),
        micros_to_local(peak_at).alias("peak_at"),
    )


def _compute_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return each minute's net `change` in concurrent rides, maximum `rise` and peak time."""
    ride_events = [
        struct(local_to_micros(time_column).alias("at"), lit(delta).alias("change"))
        for time_column, delta in (("started_at", 1), ("ended_at", -1))
    ]
    minute_window = cumulative_frame(Window.partitionBy("minute").orderBy("at"))
    hour_boundary_delta = when(col("at") % HOUR == 0, col("change")).otherwise(0)
    return (
        trips.select(inline(array(*ride_events)))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn("minute", floor_to_multiple("at", MINUTE))
        .withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            F.sum(hour_boundary_delta).alias("on_the_hour"),
            F.max("rise").alias("rise"),
            max_by("at", struct("rise", -col("at"))).alias("peak_at"),
        )
    )
