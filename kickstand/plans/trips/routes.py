"""Route metrics: station-to-station flows and the steady-state distribution of bikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from kickstand.operators.graph import stationary_distribution
from kickstand.operators.ranking import top_n_per_key
from kickstand.scratch import materialize

ROUTE_KEY = ["start_station_id", "end_station_id"]

# Theta sketches keep the 2^14 smallest hashes. Distinct counts are exact up to that cardinality
# and have a standard error of 0.8% above it.
_SKETCH_BITS = 14


def count_rides_by_route(trips: DataFrame) -> DataFrame:
    """Count `rides` for each origin-destination pair, including round trips."""
    return (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("rides"))
    )


def find_top_destinations(trips: DataFrame, limit: int = 3) -> DataFrame:
    """Return each station's most frequent destinations, with ride counts for the reverse route."""
    routes = count_rides_by_route(trips)
    station_totals = routes.groupBy("start_station_id").agg(
        F.sum("rides").alias("all_rides")
    )
    reverse_routes = routes.toDF("end_station_id", "start_station_id", "return_rides")
    top_routes = top_n_per_key(
        routes, ["start_station_id"], [desc("rides"), "end_station_id"], limit
    )
    joined = (
        top_routes.join(station_totals, "start_station_id")
        .join(reverse_routes, ROUTE_KEY, "left")
        .fillna({"return_rides": 0})
    )
    return joined.select(
        "start_station_id",
        "position",
        "end_station_id",
        "rides",
        (col("rides") / col("all_rides")).alias("share"),
        "return_rides",
        (col("rides") - col("return_rides")).alias("net_outflow"),
    )


def estimate_distinct_routes(trips: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct stations and routes per day, and distinct routes over a trailing window.

    Trips are scanned once to build daily sketches, which are merged for the trailing estimate.
    """
    trips_with_route = trips.dropna(subset=ROUTE_KEY)
    daily_sketches = trips_with_route.groupBy(
        col("started_at").cast("date").alias("day")
    ).agg(
        count("*").alias("rides"),
        theta_sketch_agg(xxhash64("start_station_id"), _SKETCH_BITS).alias("stations"),
        theta_sketch_agg(xxhash64(*ROUTE_KEY), _SKETCH_BITS).alias("routes"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(trailing_days - 1)))
    )
    daily_metrics = {
        "rides": col("rides"),
        "stations_day": theta_sketch_estimate("stations"),
        "routes_day": theta_sketch_estimate("routes"),
    }
    rolling_stats = exploded.groupBy(date_add("day", "age").alias("ride_date")).agg(
        *[
            F.max(when(col("age") == 0, value)).alias(name)
            for name, value in daily_metrics.items()
        ],
        theta_sketch_estimate(theta_union_agg("routes", _SKETCH_BITS)).alias(
            "routes_week"
        ),
    )
    return rolling_stats.filter(isnotnull("rides"))


def compute_steady_state_shares(
    trips: DataFrame, damping_factor: float = 0.85
) -> DataFrame:
    """Compute each station's steady-state share of bikes, modeling rides as a Markov chain."""
    edges = materialize(count_rides_by_route(trips).toDF("source", "target", "weight"))
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    total_rides = edges.agg(F.sum("weight")).scalar()
    shares = stationary_distribution(edges, damping_factor).join(
        departures, "node", "left"
    )
    return shares.select(
        col("node").alias("station_id"),
        col("probability").alias("steady_share"),
        (coalesce("departures", lit(0)) / total_rides).alias("departure_share"),
    )
