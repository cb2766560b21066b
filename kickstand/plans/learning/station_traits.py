"""Station usage profiles, clustering and weather sensitivity."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    isnotnull,
    lit,
    max_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from kickstand.functions.clock import is_weekend, utc_date
from kickstand.plans.demand.patterns import get_service_days
from kickstand.plans.weather.hours import has_both_measures
from kickstand.scratch import materialize

# Profiles based on fewer departures than this are too noisy.
MIN_DEPARTURES = 50

_HOURS = range(24)
# Maps each explanatory variable to the output column for its coefficient.
_COEFFICIENT_COLUMNS = {
    "temperature": "per_degree",
    "rain": "per_mm",
    "weekend": "weekend_shift",
}


def build_usage_profiles(trips: DataFrame) -> DataFrame:
    """Build a `profile` of 24 hourly departure shares per station with enough departures."""
    hourly_counts = (
        trips.filter(isnotnull("start_station_id"))
        .groupBy(
            col("start_station_id").alias("station_id"),
            F.hour("started_at").alias("hour"),
        )
        .agg(count("*").alias("rides"))
    )
    rides = col("rides")
    rides_by_hour = [
        F.sum(when(col("hour") == hour, rides).otherwise(0)) for hour in _HOURS
    ]
    profiles = hourly_counts.groupBy("station_id").agg(
        F.sum(rides).alias("departures"),
        max_by("hour", struct(rides, -col("hour"))).alias("peak_hour"),
        array(*[hour_rides / F.sum(rides) for hour_rides in rides_by_hour]).alias(
            "profile"
        ),
    )
    return profiles.filter(col("departures") >= MIN_DEPARTURES)


def cluster_stations_by_usage(
    trips: DataFrame, num_clusters: int = 3, seed: int = 1
) -> DataFrame:
    """Cluster usage profiles with k-means and add each station's distance to its centroid."""
    profiles = materialize(build_usage_profiles(trips)).withColumn(
        "features", array_to_vector("profile")
    )
    # K-means fails with fewer than two distinct points.
    if len(profiles.select("profile").distinct().take(2)) < 2:
        clustered = profiles.withColumn("cluster_id", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster_id"
        )
        clustered = kmeans.fit(profiles).transform(profiles)

    mean_profile = array(*[avg(col("profile")[hour]) for hour in _HOURS])
    centroids = clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = [
        F.pow(col("profile")[hour] - col("centre")[hour], 2) for hour in _HOURS
    ]
    distance = sqrt(sum(squared_diffs)).alias("distance")
    # Safe to broadcast: one centroid per cluster.
    with_centroid = clustered.join(broadcast(centroids), "cluster_id")
    return with_centroid.select(
        "station_id", "departures", "peak_hour", "cluster_id", distance
    )


def fit_weather_sensitivity(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Regress each station's daily departures on temperature, rain and weekends by least squares.

    All stations share the same design matrix, so the normal equations are solved once. Each
    station's coefficients then reduce to sums over its trips; days without trips contribute zero.
    """
    daily_features = materialize(
        weather.filter(has_both_measures())
        .groupBy(utc_date("observed_at").alias("day"))
        .agg(
            avg("temperature_c").alias("temperature"),
            F.sum("precipitation_mm").alias("rain"),
        )
        .join(get_service_days(trips), "day")
        .withColumn("weekend", is_weekend("day").cast("double"))
    )
    day_count, means, covariance = daily_features.agg(
        count("*"),
        array(*map(avg, _COEFFICIENT_COLUMNS)),
        array(
            *[
                array(*[covar_pop(x, y) for y in _COEFFICIENT_COLUMNS])
                for x in _COEFFICIENT_COLUMNS
            ]
        ),
    ).first()
    weights = _compute_trip_weights(day_count, means, covariance)
    return (
        trips.filter(isnotnull("start_station_id"))
        .withColumn("day", col("started_at").cast("date"))
        # Safe to broadcast: one row per calendar day.
        .join(broadcast(daily_features), "day", "left")
        .groupBy(col("start_station_id").alias("station_id"))
        .agg(
            lit(day_count).cast("bigint").alias("day_count"),
            count("weekend").alias("departures"),
            *[F.sum(weight).alias(name) for name, weight in weights.items()],
        )
    )


def _compute_trip_weights(
    day_count: int, means: list[float], covariance: list[list[float]]
) -> dict[str, Column]:
    """Return one trip's contribution to each coefficient, or nulls if there is no unique fit."""
    names = ["intercept", *_COEFFICIENT_COLUMNS.values()]
    if not _has_unique_fit(day_count, means, covariance):
        return dict.fromkeys(names, lit(None).cast("double"))
    inverse = (np.linalg.inv(covariance) / day_count).tolist()
    centred = [col(name) - mean for name, mean in zip(_COEFFICIENT_COLUMNS, means)]
    slopes = [
        sum(factor * value for factor, value in zip(row, centred)) for row in inverse
    ]
    intercept = 1 / day_count - sum(mean * slope for mean, slope in zip(means, slopes))
    return {
        name: zeroifnull(weight) for name, weight in zip(names, [intercept, *slopes])
    }


def _has_unique_fit(
    day_count: int, means: list[float], covariance: list[list[float]]
) -> bool:
    """Check that the variables are neither constant nor collinear, within numerical tolerance."""
    if day_count <= len(_COEFFICIENT_COLUMNS) or not np.isfinite(covariance).all():
        return False
    stddev = np.sqrt(np.diag(covariance))
    if (stddev <= 1e-9 * np.abs(means)).any():
        return False
    return bool(np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min() > 1e-10)
