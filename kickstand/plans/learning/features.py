"""Per-snapshot features, labelled by whether the station ran empty in the next 30 minutes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    hour,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from kickstand.functions.clock import (
    CITY_ZONE,
    HOUR,
    MINUTE,
    floor_timestamp,
    iso_weekday,
    add_micros,
    to_local_time,
    truncate_to_hour,
)
from kickstand.operators.sequences import preceding_frame, cumulative_frame
from kickstand.plans.demand.mart import hourly_flow
from kickstand.plans.rebalancing.risk import (
    DRAIN_MINUTES,
    DRAIN_WINDOW,
    HORIZON_MINUTES,
    URGENT_MINUTES,
)
from kickstand.plans.stations.dimension import current_stations
from kickstand.plans.status.timeline import count_decrease, bucket_by_time
from kickstand.plans.weather.hours import MEASURE_COLUMNS, deduplicate_hourly_weather
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import partition_by_day

LABEL_WINDOW = 30 * MINUTE

FEATURES_LAYOUT = TableSpec(
    "dockout_features",
    """station_id string, observed_at timestamp, bikes int, hour_of_day int, weekday int,
    bikes_lost_30m bigint, temperature_c double, precipitation_mm double,
    prev_departures bigint, prev_arrivals bigint, label boolean""",
    ("station_id", "observed_at"),
    partition_by_day("observed_at"),
)


def build_stock_features(snapshots: DataFrame, timezone: str = CITY_ZONE) -> DataFrame:
    """Compute local time, recent losses and `label` per snapshot of a renting station with bikes.

    The label is null if the station did not report again within the label window.
    """
    bucketed, _ = bucket_by_time(snapshots, DRAIN_WINDOW, LABEL_WINDOW)
    bikes = col("num_bikes_available")
    ts = col("at")
    desc_window = Window.partitionBy("station_id", "slice").orderBy(ts.desc())
    next_ts = lag(ts).over(desc_window)
    next_bikes = lag(bikes).over(desc_window)
    next_empty_ts = F.min(when(bikes <= 0, ts)).over(preceding_frame(desc_window))
    runs_empty = coalesce(next_empty_ts <= ts + LABEL_WINDOW, lit(False))
    is_eligible = col("is_installed") & col("is_renting") & (bikes > 0)
    reports = bucketed.withColumns(
        {
            "bikes": bikes,
            "next_at": next_ts,
            "fall": when(
                next_ts < ts + DRAIN_WINDOW, count_decrease(bikes, next_bikes)
            ),
            "label": when(next_ts <= ts + LABEL_WINDOW, runs_empty),
            "wanted": col("own") & is_eligible,
        }
    )
    local_time = to_local_time(timestamp_micros(ts), timezone)
    return _with_recent_losses(reports).select(
        "station_id",
        timestamp_micros(ts).alias("observed_at"),
        "bikes",
        hour(local_time).alias("hour_of_day"),
        iso_weekday(local_time).alias("weekday"),
        "bikes_lost_30m",
        "label",
    )


def _with_recent_losses(reports: DataFrame) -> DataFrame:
    """Return the `wanted` reports with the sum of bike decreases fully inside their drain window.

    A sliding frame would re-aggregate the whole window for every row. Instead, each decrease is
    added to a running total when it is observed, at `next_at`, and subtracted when the earlier of
    its two reports leaves the window.
    """

    def make_event(event_ts: Column, delta: Column, is_reading: bool = False) -> Column:
        reading_flag = lit(is_reading).alias("is_reading")
        return struct(
            event_ts.alias("at"), delta.cast("bigint").alias("change"), reading_flag
        )

    ts, decrease = col("at"), col("fall")
    events = array(
        when(col("wanted"), make_event(ts, lit(0), is_reading=True)),
        when(decrease > 0, make_event(col("next_at"), decrease)),
        when(decrease > 0, make_event(ts + DRAIN_WINDOW, -decrease)),
    )
    running_window = cumulative_frame(
        Window.partitionBy("station_id", "slice").orderBy("at", "is_reading")
    )
    return (
        reports.select("station_id", "slice", "bikes", "label", inline(events))
        .filter(ts.isNotNull())
        .withColumn("bikes_lost_30m", F.sum("change").over(running_window))
        .filter("is_reading")
    )


def build_features(
    snapshots: DataFrame,
    stations: DataFrame,
    trips: DataFrame,
    weather: DataFrame,
    timezone: str = CITY_ZONE,
) -> DataFrame:
    """Enrich `build_stock_features` with hourly weather and the previous hour's station demand."""
    one_hour_earlier = add_micros("observed_at", -HOUR)
    stock_features = build_stock_features(snapshots, timezone)
    with_join_keys = stock_features.withColumns(
        {
            "hour_utc": floor_timestamp("observed_at", HOUR),
            "hour": truncate_to_hour(to_local_time(one_hour_earlier, timezone)),
        }
    )
    station_lookup = current_stations(stations).select("station_id", "short_name")
    demand = (
        hourly_flow(trips)
        .withColumnRenamed("station_id", "short_name")
        .join(station_lookup, "short_name")
    )
    with_demand = with_join_keys.join(demand, ["station_id", "hour"], "left")
    with_weather = with_demand.join(
        deduplicate_hourly_weather(weather), "hour_utc", "left"
    )
    return with_weather.select(
        *stock_features.drop("label").columns,
        *MEASURE_COLUMNS,
        zeroifnull("departures").alias("prev_departures"),
        zeroifnull("arrivals").alias("prev_arrivals"),
        "label",
    )


def backtest_drain_rule(features: DataFrame) -> DataFrame:
    """Backtest the rule "empty within N minutes at this drain rate" per N and hour of day."""
    thresholds = explode(lit([URGENT_MINUTES, HORIZON_MINUTES]))
    examples = features.filter(isnotnull("label")).withColumn(
        "alert_minutes", thresholds
    )
    bikes = col("bikes").cast("bigint")
    bikes_lost = col("bikes_lost_30m")
    alert = bikes * DRAIN_MINUTES <= bikes_lost * col("alert_minutes")
    label = col("label")
    true_positives = count_if(alert & label)
    return examples.groupBy("alert_minutes", "hour_of_day").agg(
        true_positives.alias("true_pos"),
        count_if(alert & ~label).alias("false_pos"),
        count_if(~alert & label).alias("false_neg"),
        count_if(~alert & ~label).alias("true_neg"),
        try_divide(true_positives, count_if(alert)).alias("alert_precision"),
        try_divide(true_positives, count_if(label)).alias("alert_recall"),
    )
