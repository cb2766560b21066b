"""Demand by region, by hour of the week, by weather, and over the course of a day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from kickstand.functions.clock import (
    CITY_ZONE,
    local_time_at_hour,
    from_local_time,
    iso_weekday,
    truncate_to_hour,
)
from kickstand.operators.sequences import cumulative_frame
from kickstand.operators.temporal import point_in_time_join
from kickstand.plans.demand.mart import hourly_flow
from kickstand.plans.stations.dimension import region_label
from kickstand.plans.trips.movements import flow_aggregates, to_movements, net_flow
from kickstand.plans.weather.hours import has_both_measures, get_weather_by_local_hour

TEMPERATURE_BAND_DEGREES = 5.0


def get_service_days(trips: DataFrame) -> DataFrame:
    """Each `day` on which a trip starts. The calendar bounds its size, so it may be broadcast."""
    return trips.select(col("started_at").cast("date").alias("day")).distinct()


def find_busiest_station(trips: DataFrame) -> str | None:
    """The station number with the most departures, the least of equals; None without any."""
    starts = (
        trips.filter(isnotnull("start_station_id")).groupBy("start_station_id").count()
    )
    busiest = starts.orderBy(desc("count"), "start_station_id").first()
    return busiest.start_station_id if busiest else None


def count_citywide_hourly_rides(trips: DataFrame) -> DataFrame:
    """The `rides` that start in every `hour` of every service day, idle hours included."""
    ridden = trips.groupBy(truncate_to_hour("started_at").alias("hour")).agg(
        count("*").alias("rides")
    )
    days = ridden.groupBy(col("hour").cast("date").alias("day")).agg(
        map_from_entries(collect_list(struct(hour("hour"), "rides"))).alias("by_hour")
    )
    hours = days.withColumn("number", explode(sequence(lit(0), lit(23))))
    rides = zeroifnull(try_element_at("by_hour", "number"))
    return hours.select(
        local_time_at_hour("day", "number").alias("hour"), rides.alias("rides")
    )


def aggregate_demand_by_region(
    trips: DataFrame, stations: DataFrame, zone: str = CITY_ZONE
) -> DataFrame:
    """Daily totals per region, each movement in the region its station belonged to at the time."""
    moved = to_movements(trips).select(
        col("station_id").alias("short_name"),
        from_local_time("moved_at", zone).alias("instant"),
        col("moved_at").cast("date").alias("ride_date"),
        "departures",
        "arrivals",
    )
    placed = point_in_time_join(moved, stations, "short_name", "instant", ["region_id"])
    station_days = placed.groupBy(
        region_label("version.region_id"), "ride_date", "short_name"
    ).agg(*flow_aggregates())
    totals = station_days.groupBy("region_id", "ride_date").agg(
        *flow_aggregates(), count("*").alias("active_stations")
    )
    return totals.select(
        "region_id",
        "ride_date",
        "departures",
        "arrivals",
        net_flow(),
        "active_stations",
    )


def build_weekly_profile(trips: DataFrame) -> DataFrame:
    """Each station's mean flow per weekday and hour, with idle service days counting as zero."""
    days = get_service_days(trips).withColumn("weekday", iso_weekday("day"))
    counted_days = days.withColumn(
        "day_count", count("*").over(Window.partitionBy("weekday"))
    )
    hours = hourly_flow(trips).withColumn("day", col("hour").cast("date"))
    slots = hours.join(broadcast(counted_days), "day").groupBy(
        "station_id", "weekday", hour("hour").alias("hour_of_day"), "day_count"
    )
    means = [
        (F.sum(name) / col("day_count")).alias(f"avg_{name}")
        for name in ("departures", "arrivals", "net_flow")
    ]
    return slots.agg(*means, F.max("departures").alias("max_departures"))


def aggregate_demand_by_weather(
    trips: DataFrame, weather: DataFrame, zone: str = CITY_ZONE
) -> DataFrame:
    """Citywide rides per kind of weather, relative to what is usual at those hours of the week."""
    hours = count_citywide_hourly_rides(trips)
    same_slot = Window.partitionBy(iso_weekday("hour"), hour("hour"))
    expected = hours.withColumn("expected", avg("rides").over(same_slot))
    measured = expected.join(get_weather_by_local_hour(weather, zone), "hour").filter(
        has_both_measures()
    )
    band = (
        floor(col("temperature_c") / TEMPERATURE_BAND_DEGREES)
        * TEMPERATURE_BAND_DEGREES
    )
    kinds = measured.groupBy(
        (col("precipitation_mm") > 0).alias("wet"),
        band.try_cast("int").alias("temperature_band"),
    )
    return kinds.agg(
        count("*").alias("hour_count"),
        F.sum("rides").alias("rides"),
        try_divide(F.sum("rides"), F.sum("expected")).alias("demand_index"),
    )


def compute_daily_imbalance(trips: DataFrame) -> DataFrame:
    """The bikes and free docks a station needed at midnight to get through each day on its own.

    The balance is followed within each hour first, so a busy station's day is never one task.
    """
    moments = (
        to_movements(trips).groupBy("station_id", "moved_at").agg(*flow_aggregates())
    )
    in_hour = cumulative_frame(
        Window.partitionBy("station_id", "hour").orderBy("moved_at")
    )
    hours = (
        moments.select("*", net_flow(), truncate_to_hour("moved_at").alias("hour"))
        .withColumn("balance", F.sum("net_flow").over(in_hour))
        .groupBy("station_id", "hour")
        .agg(
            *flow_aggregates(),
            F.min("balance").alias("lowest"),
            F.max("balance").alias("highest"),
        )
    )
    in_day = cumulative_frame(
        Window.partitionBy("station_id", "ride_date").orderBy("hour")
    )
    return (
        hours.select("*", net_flow(), col("hour").cast("date").alias("ride_date"))
        .withColumn("opening", F.sum("net_flow").over(in_day) - col("net_flow"))
        .groupBy("station_id", "ride_date")
        .agg(
            *flow_aggregates(),
            F.sum("net_flow").alias("net_flow"),
            greatest(-F.min(col("opening") + col("lowest")), lit(0)).alias(
                "bikes_needed"
            ),
            greatest(F.max(col("opening") + col("highest")), lit(0)).alias(
                "docks_needed"
            ),
        )
    )
