"""Helpers for reading the SCD Type 2 station dimension.

A station has two ids. Status data and tasks use `station_id`; trips use its `short_name`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, isnotnull, isnull, lit, max_by

from kickstand.operators.ranking import first_per_key
from kickstand.operators.temporal import point_in_time_join

NO_REGION = "(none)"


def region_label(region_col: str = "region_id") -> Column:
    """Return the region id, replacing null with `NO_REGION` so those rows are still reported."""
    return coalesce(region_col, lit(NO_REGION)).alias("region_id")


def current_stations(stations: DataFrame) -> DataFrame:
    """Return each station's current version; the highest `id` wins if bad data has several."""
    return first_per_key(
        stations.filter(isnull("valid_to")), ["station_id"], [desc("id")]
    )


def build_short_name_lookup(stations: DataFrame, *attributes: str) -> DataFrame:
    """Map each current `short_name` to its `station_id`; the highest `id` wins on duplicates."""
    current = stations.filter(isnull("valid_to") & isnotnull("short_name"))
    agg_exprs = [max_by(name, "id").alias(name) for name in ("station_id", *attributes)]
    return current.groupBy("short_name").agg(*agg_exprs)


def with_station_version(
    snapshots: DataFrame, stations: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add a `version` struct with the station version valid at each snapshot's `observed_at`."""
    return point_in_time_join(
        snapshots, stations, "station_id", "observed_at", attributes
    )
