"""Station dimension reports: change log, capacity mismatches and walkable service zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_subtract,
    when,
    zeroifnull,
)

from kickstand.functions.clock import utc_date
from kickstand.functions.geo import distance_metres, place
from kickstand.operators.sequences import with_previous_row
from kickstand.operators.skew import lookup_join
from kickstand.operators.spatial import cluster_by_distance
from kickstand.plans.stations.dimension import current_stations, with_station_version
from kickstand.schemas import STATION_ATTRIBUTES
from kickstand.scratch import materialize

MAX_WALK_METRES = 350

# Together these account for every dock. E-bikes are already counted in the available bikes.
_CAPACITY_COLUMNS = (
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
)


def build_change_log(stations: DataFrame) -> DataFrame:
    """Return one row per station version that has a predecessor, describing what changed."""
    with_previous = with_previous_row(
        stations,
        ["station_id"],
        utc_date("valid_from"),
        ["valid_from", "id"],
        STATION_ATTRIBUTES,
    ).filter(isnotnull("previous"))
    changed_fields = [
        when(~col(name).eqNullSafe(col("previous")[name]), name)
        for name in STATION_ATTRIBUTES
    ]
    return with_previous.select(
        col("id").alias("version_id"),
        "station_id",
        col("valid_from").alias("changed_at"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
        col("previous.name").alias("old_name"),
        col("name").alias("new_name"),
        try_subtract("capacity", "previous.capacity").alias("capacity_change"),
        distance_metres(place("previous.lat", "previous.lon"), place()).alias(
            "moved_metres"
        ),
    )


def enrich_snapshots(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Add point-in-time station attributes and the fill ratio to each snapshot."""
    snapshot_cols = ["station_id", "observed_at", "num_bikes_available"]
    attributes = ["name", "short_name", "capacity", "region_id"]
    capacity = col("version.capacity")
    return with_station_version(
        snapshots.select(*snapshot_cols), stations, attributes
    ).select(
        *snapshot_cols,
        col("version.id").alias("version_id"),
        *[f"version.{name}" for name in attributes],
        when(capacity > 0, col("num_bikes_available") / capacity).alias("fill_ratio"),
    )


def find_capacity_mismatches(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Find station versions whose reported bikes and docks do not always sum to their capacity."""
    total_docks = sum(col(name).cast("bigint") for name in _CAPACITY_COLUMNS).alias(
        "docks"
    )
    dock_counts = snapshots.filter("is_installed").select(
        "station_id", "observed_at", total_docks
    )
    versioned = with_station_version(dock_counts, stations, ["capacity"]).select(
        "*", "version.*"
    )
    excess = col("docks") - col("capacity")
    version_stats = versioned.groupBy(
        col("id").alias("version_id"), "station_id", "capacity"
    ).agg(
        count("*").alias("reports"),
        count_if(excess != 0).alias("mismatches"),
        F.min(excess).alias("min_excess"),
        F.max(excess).alias("max_excess"),
        F.max(when(excess != 0, col("observed_at"))).alias("last_mismatch_at"),
    )
    return version_stats.filter(col("mismatches") > 0)


def assign_service_zones(
    stations: DataFrame, max_walk_metres: int = MAX_WALK_METRES
) -> DataFrame:
    """Assign each current station a zone: its connected component under `max_walk_metres`."""
    current = current_stations(stations).select(
        "station_id",
        place().alias("place"),
        zeroifnull("capacity").cast("bigint").alias("capacity"),
    )
    clustered = materialize(
        cluster_by_distance(current.filter(isnotnull("place")), max_walk_metres)
    )
    zones = clustered.groupBy("group").agg(
        F.min("station_id").alias("zone_id"),
        count("*").alias("zone_stations"),
        F.sum("capacity").alias("zone_capacity"),
    )
    station_zones = lookup_join(
        clustered.select("station_id", "group"), zones, ["group"]
    ).drop("group")
    singleton_zones = current.filter(isnull("place")).select(
        "station_id", "station_id", lit(1), "capacity"
    )
    return station_zones.union(singleton_zones)
