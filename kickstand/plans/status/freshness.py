"""Freshness of stored status data: stale stations, latest snapshots and ingest lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lead, max_by, unix_micros

from kickstand.functions.clock import (
    MINUTE,
    SECOND,
    floor_div,
    seconds_between,
    utc_date,
)
from kickstand.operators.quantiles import approx_quantiles, exact_quantiles
from kickstand.operators.ranking import top_n_per_key
from kickstand.plans.stations.dimension import current_stations
from kickstand.plans.status.timeline import MAX_REPORT_GAP

LATE_LAG_THRESHOLD = 5 * MINUTE


def find_stale_stations(
    snapshots: DataFrame, stations: DataFrame, now: int
) -> DataFrame:
    """Find current stations that last reported over `MAX_REPORT_GAP` before `now`, or never."""
    latest = snapshots.groupBy("station_id").agg(
        F.max("observed_at").alias("last_observed_at"),
        max_by("num_bikes_available", "observed_at").alias("last_bikes"),
    )
    current = current_stations(stations).select("station_id", "name", "region_id")
    report_age = now - unix_micros("last_observed_at")
    stale = current.join(latest, "station_id", "left").filter(
        report_age.isNull() | (report_age > MAX_REPORT_GAP)
    )
    return stale.withColumn("silent_seconds", floor_div(report_age, SECOND))


def get_latest_snapshots(snapshots: DataFrame, limit: int = 50) -> DataFrame:
    """Return each station's latest `limit` snapshots, with deltas between consecutive ones."""
    latest = top_n_per_key(snapshots, ["station_id"], [desc("observed_at")], limit)
    newest_first = Window.partitionBy("station_id").orderBy("position")
    bikes = col("num_bikes_available").cast("bigint")
    return latest.select(
        "station_id",
        "position",
        "observed_at",
        "num_bikes_available",
        "num_docks_available",
        (bikes - lead(bikes).over(newest_first)).alias("bike_delta"),
        seconds_between(lead("observed_at").over(newest_first), "observed_at").alias(
            "gap_seconds"
        ),
    )


def compute_daily_lag(snapshots: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingest lag (observation to ingestion) per ingest date."""
    lags = snapshots.select(
        utc_date("ingested_at").alias("ingest_date"),
        (unix_micros("ingested_at") - unix_micros("observed_at")).alias("lag"),
    )
    totals = lags.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        F.max("lag").alias("max"),
        count_if(col("lag") > LATE_LAG_THRESHOLD).alias("late_rows"),
        count_if(col("lag") < 0).alias("early_rows"),
    )
    percentiles = exact_quantiles(
        lags, ["ingest_date"], "lag", {"p50": 0.5, "p95": 0.95}, SECOND
    )
    return totals.join(percentiles, "ingest_date").select(
        "ingest_date",
        "row_count",
        *[
            (col(name) / SECOND).alias(f"{name}_seconds")
            for name in ("p50", "p95", "max")
        ],
        "late_rows",
        "early_rows",
    )


def estimate_lag_per_station(snapshots: DataFrame) -> DataFrame:
    """Compute approximate ingest lag quantiles per station.

    Slow connections show up as long tails, and clocks that run ahead as negative lag.
    """
    lags = snapshots.withColumn("lag", seconds_between("observed_at", "ingested_at"))
    probabilities = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return lags.groupBy("station_id").agg(
        count("*").alias("reports"),
        F.max("lag").alias("max_seconds"),
        *approx_quantiles("lag", probabilities),
    )
