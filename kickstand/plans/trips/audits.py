"""Pre- and post-load data quality audits: rejected rows, duplicate rides and unmatched stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    month,
    posexplode,
    regexp_replace,
    size,
    struct,
    when,
    year,
)

from kickstand.plans.stations.dimension import build_short_name_lookup
from kickstand.plans.trips.cleaning import (
    REJECTION_REASONS,
    rejection_reason,
    filter_valid_rides,
)
from kickstand.plans.trips.movements import flow_aggregates, to_movements
from kickstand.schemas import TRIP_COLUMNS
from kickstand.sources.trip_files import TripArchives

# Matches a decimal with trailing zeros. Captures the integer part and any fraction before the zeros.
_TRAILING_ZEROS_PATTERN = r"\A(\d+)(?:(\.\d*[1-9])|\.)0+\z"


def audit_files(archives: TripArchives) -> DataFrame:
    """Report each file's header check, row counts by validation result and valid-row anomalies."""
    is_valid = isnull("rejection")
    in_year = year("started_at") == col("file_year")
    in_month = in_year & (month("started_at") == col("file_month"))
    counts = (
        archives.rides()
        .withColumn("rejection", rejection_reason())
        .groupBy("file_name")
        .agg(
            count("*").alias("data_rows"),
            *[
                count_if(col("rejection") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            count_if(is_valid).alias("valid_rows"),
            count_if(is_valid & isnull("rideable_type")).alias("missing_type"),
            count_if(is_valid & isnull("end_station_id")).alias("undocked"),
            count_if(is_valid & ~in_month).alias("outside_month"),
        )
    )
    return archives.headers().join(counts, "file_name", "left").fillna(0)


def find_duplicate_rides(rides: DataFrame, trips: DataFrame) -> DataFrame:
    """Find ride ids that are duplicated among the valid `rides` or already exist in `trips`."""
    content = struct(*[name for name in TRIP_COLUMNS if name != "ride_id"])
    valid_rides = filter_valid_rides(rides).select(
        "ride_id", "file_year", "file_month", content.alias("content")
    )
    per_version = valid_rides.groupBy("ride_id", "content").agg(
        count("*").alias("copies"),
        collect_set(struct("file_year", "file_month")).alias("months"),
    )
    # Explode to one row per version and month so that a single aggregation can count both.
    exploded = per_version.select(
        "ride_id", "content", "copies", posexplode("months").alias("nth", "month")
    )
    is_first_row = col("nth") == 0
    per_ride = exploded.groupBy("ride_id").agg(
        F.sum(when(is_first_row, col("copies"))).alias("copies"),
        count_if(is_first_row).alias("versions"),
        size(collect_set("month")).cast("bigint").alias("file_months"),
        F.min("content").alias("content"),
    )
    joined = per_ride.join(
        trips.select("ride_id", content.alias("stored")), "ride_id", "left"
    )
    in_warehouse = isnotnull("stored")
    differs = (col("versions") > 1) | (col("content") != col("stored"))
    return joined.filter(in_warehouse | (col("copies") > 1)).select(
        "ride_id",
        "copies",
        "versions",
        "file_months",
        in_warehouse.alias("in_warehouse"),
        when(in_warehouse, differs).alias("differs_from_warehouse"),
    )


def find_unmatched_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Find trip station numbers that do not match exactly one current station's `short_name`."""
    per_name = (
        to_movements(trips)
        .groupBy("station_id", "station_name")
        .agg(*flow_aggregates())
    )
    negated_count = -(col("departures") + col("arrivals"))
    most_frequent = F.min(
        when(isnotnull("station_name"), struct(negated_count, "station_name"))
    )
    trip_stations = per_name.groupBy(col("station_id").alias("short_name")).agg(
        *flow_aggregates(), most_frequent["station_name"].alias("common_name")
    )
    open_row_counts = stations.groupBy("short_name").agg(
        count_if(isnull("valid_to")).alias("open_rows")
    )
    reason = (
        when(isnull("open_rows"), "unknown")
        .when(col("open_rows") == 0, "former")
        .when(col("open_rows") > 1, "ambiguous")
    )
    return (
        trip_stations.join(open_row_counts, "short_name", "left")
        .select(
            col("short_name").alias("trip_station_id"),
            reason.alias("reason"),
            "departures",
            "arrivals",
            "common_name",
        )
        .filter(isnotnull("reason"))
    )


def suggest_station_number_repairs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Match unknown trip station numbers to current station numbers with trailing zeros stripped.

    Parsing a station number as a decimal drops its trailing zeros: '2000.10' becomes '2000.1'.
    A repair is suggested only when exactly one current station number matches.
    """
    trip_stations = (
        to_movements(trips)
        .groupBy(col("station_id").alias("trip_station_id"))
        .agg(*flow_aggregates())
    )
    known_numbers = stations.select(
        col("short_name").alias("trip_station_id")
    ).distinct()
    stripped_number = regexp_replace(
        "short_name", _TRAILING_ZEROS_PATTERN, "$1$2"
    ).alias("trip_station_id")
    unique_matches = (
        build_short_name_lookup(stations)
        .groupBy(stripped_number)
        .agg(
            count("*").alias("candidates"),
            F.min(struct("short_name", "station_id")).alias("only"),
        )
        .filter(col("candidates") == 1)
    )
    return (
        trip_stations.join(known_numbers, "trip_station_id", "left_anti")
        .join(unique_matches, "trip_station_id")
        .select("trip_station_id", "only.*", "departures", "arrivals")
    )
