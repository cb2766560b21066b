"""Reconcile recorded trips with the stock reported by stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, timestamp_micros, unix_micros

from kickstand.functions.clock import CITY_ZONE, SECOND, from_local_time
from kickstand.operators.skew import lookup_join
from kickstand.operators.temporal import as_of_join
from kickstand.plans.stations.dimension import build_short_name_lookup
from kickstand.plans.status.timeline import MAX_REPORT_GAP, bucket_by_time
from kickstand.plans.trips.movements import flow_aggregates, to_movements

# Smaller differences are treated as noise from clock skew between the two sources.
MIN_UNEXPLAINED_BIKES = 5


def get_stock_at_trip_start(
    trips: DataFrame,
    stations: DataFrame,
    snapshots: DataFrame,
    time_zone: str = CITY_ZONE,
) -> DataFrame:
    """Return each trip with its start station's stock, dropping trips with no recent snapshot."""
    trip_starts = trips.select(
        "ride_id",
        "rideable_type",
        col("start_station_id").alias("short_name"),
        unix_micros(from_local_time("started_at", time_zone)).alias("at"),
    )
    station_starts = lookup_join(
        trip_starts, build_short_name_lookup(stations), ["short_name"]
    ).drop("short_name")
    stock = snapshots.select(
        "station_id",
        unix_micros("observed_at").alias("at"),
        "num_bikes_available",
        "num_ebikes_available",
    )
    matched = as_of_join(station_starts, stock, ["station_id"], MAX_REPORT_GAP).filter(
        isnotnull("match")
    )
    return matched.select(
        "ride_id",
        "rideable_type",
        "station_id",
        timestamp_micros("match.at").alias("observed_at"),
        "match.num_bikes_available",
        "match.num_ebikes_available",
        ((col("at") - col("match.at")) / SECOND).alias("age_seconds"),
    )


def find_unexplained_moves(
    snapshots: DataFrame,
    stations: DataFrame,
    trips: DataFrame,
    time_zone: str = CITY_ZONE,
) -> DataFrame:
    """Find stock changes between consecutive snapshots that the trips in between do not explain."""
    station_lookup = build_short_name_lookup(stations)
    intervals = _pair_consecutive_reports(
        lookup_join(
            snapshots, station_lookup.select("station_id"), ["station_id"], "left_semi"
        )
    )
    movements = to_movements(trips).select(
        col("station_id").alias("short_name"),
        unix_micros(from_local_time("moved_at", time_zone)).alias("at"),
        "departures",
        "arrivals",
    )
    station_movements = lookup_join(movements, station_lookup, ["short_name"]).drop(
        "short_name"
    )
    matched = as_of_join(
        station_movements,
        intervals.drop("bike_change"),
        ["station_id"],
        MAX_REPORT_GAP,
        forward=True,
    )
    interval_flows = (
        matched.filter(col("at") > col("match.since"))
        .groupBy("station_id", col("match.at").alias("at"))
        .agg(*flow_aggregates())
    )
    intervals_with_flows = intervals.join(
        interval_flows, ["station_id", "at"], "left"
    ).fillna(0)
    return intervals_with_flows.select(
        "station_id",
        timestamp_micros("since").alias("from_at"),
        timestamp_micros("at").alias("to_at"),
        "bike_change",
        "departures",
        "arrivals",
        (col("bike_change") + col("departures") - col("arrivals")).alias("unexplained"),
    ).filter(F.abs("unexplained") >= MIN_UNEXPLAINED_BIKES)


def _pair_consecutive_reports(snapshots: DataFrame) -> DataFrame:
    """Pair consecutive snapshots of an installed station that are within `MAX_REPORT_GAP`."""
    bucketed, window = bucket_by_time(snapshots, look_back=MAX_REPORT_GAP)
    bikes = col("num_bikes_available").cast("bigint")
    pairs = bucketed.withColumns(
        {
            "since": lag("at").over(window),
            "bike_change": bikes - lag(bikes).over(window),
            "installed": col("is_installed") & lag("is_installed").over(window),
        }
    )
    is_valid_pair = (
        col("own") & col("installed") & (col("at") - col("since") <= MAX_REPORT_GAP)
    )
    return pairs.filter(is_valid_pair).select(
        "station_id", "since", "at", "bike_change"
    )
