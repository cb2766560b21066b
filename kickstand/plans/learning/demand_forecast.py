"""Forecast hourly departures per station.

    departures = citywide rides in that slot x the station's share of the slot x weather factor

A slot is an hour of the day, split by weekday and weekend. Most stations have few rides per slot,
so their per-slot share is shrunk towards their overall share of rides.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    hour,
    isnotnull,
    lit,
    log1p,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from kickstand.functions.clock import CITY_ZONE, local_time_at_hour, is_weekend
from kickstand.plans.demand.mart import compute_hourly_departures
from kickstand.plans.demand.patterns import count_citywide_hourly_rides
from kickstand.plans.weather.hours import get_weather_by_local_hour
from kickstand.scratch import materialize

TEST_DAYS = 7

# Smoothing prior: above this many expected rides in a slot, a station's own counts outweigh the
# citywide pattern.
_PRIOR_RIDES = 4.0


def forecast_last_week(
    trips: DataFrame, weather: DataFrame, timezone: str = CITY_ZONE
) -> DataFrame:
    """Return actual, baseline and predicted departures per station and hour of the test period.

    The test period is the last seven service days, and only `departures` depends on its trips.
    The baseline is the station's mean over all training hours.
    """
    hourly_rides = materialize(count_citywide_hourly_rides(trips))
    day = unix_date(col("hour").cast("date")).alias("day")
    last_days = hourly_rides.select(day).distinct().orderBy(desc("day")).take(TEST_DAYS)
    test_days = lit([row.day for row in last_days]).cast("array<int>")
    is_training = day < array_min(test_days)
    total_rides, training_hours = (
        hourly_rides.filter(is_training).agg(F.sum("rides"), count("*")).first()
    )

    city_forecast = _forecast_citywide_demand(
        hourly_rides.join(get_weather_by_local_hour(weather, timezone), "hour", "left")
        .withColumn("slot", _hour_slot())
        .withColumn("rides", when(is_training, col("rides")))
    )
    departures = compute_hourly_departures(trips)
    rides_by_slot = (
        departures.filter(is_training)
        .groupBy("station_id", _hour_slot().alias("slot"))
        .agg(F.sum("departures").alias("own_slot_rides"))
    )
    station_hours = (
        rides_by_slot.groupBy("station_id")
        .agg(F.sum("own_slot_rides").alias("own_rides"))
        .withColumn("day", explode(test_days))
        .withColumn("number", explode(sequence(lit(0), lit(23))))
        .withColumn("hour", local_time_at_hour(date_from_unix_date("day"), "number"))
        # Safe to broadcast: one citywide row per test hour.
        .join(broadcast(city_forecast.filter(~is_training)), "hour")
        .join(rides_by_slot, ["station_id", "slot"], "left")
        .join(departures.filter(~is_training), ["station_id", "hour"], "left")
    )
    station_share = col("own_rides") / lit(total_rides)
    expected_in_slot = station_share * col("slot_rides")
    slot_factor = (zeroifnull("own_slot_rides") + _PRIOR_RIDES) / (
        expected_in_slot + _PRIOR_RIDES
    )
    return station_hours.select(
        "station_id",
        "hour",
        zeroifnull("departures").alias("departures"),
        (col("own_rides") / training_hours).alias("baseline"),
        (col("city_forecast") * station_share * slot_factor).alias("predicted"),
    )


def compute_error_ratio(forecast: DataFrame) -> float | None:
    """Return the ratio of forecast to baseline squared error; below 1 beats the baseline."""

    def sum_squared_errors(estimate_col: str) -> Column:
        return F.sum(F.pow(col(estimate_col) - col("departures"), 2))

    ratio = try_divide(sum_squared_errors("predicted"), sum_squared_errors("baseline"))
    return forecast.agg(ratio).first()[0]


def _hour_slot() -> Column:
    return hour("hour") + when(is_weekend("hour"), 24).otherwise(0)


def _forecast_citywide_demand(hourly_rides: DataFrame) -> DataFrame:
    """Predict the hourly `city_forecast` with a Poisson regression fitted on non-null `rides`.

    Missing or out-of-range weather is imputed as the slot's mean temperature and no rain.
    """
    slot_window = Window.partitionBy("slot")
    hour_window = Window.partitionBy(hour("hour"))
    raw_temperature = col("temperature_c")
    raw_rain = col("precipitation_mm")
    temperature = when(F.abs(raw_temperature) < 100, raw_temperature)
    rain = when(raw_rain.between(0, 1000), raw_rain).otherwise(0)
    with_slot_stats = hourly_rides.withColumns(
        {
            "usual": coalesce(
                avg("rides").over(slot_window), avg("rides").over(hour_window)
            ),
            "warmth": coalesce(temperature - avg(temperature).over(slot_window), lit(0))
            / 10,
            "slot_rides": F.sum("rides").over(slot_window),
        }
    )
    features = array_to_vector(array("warmth", (rain > 0).cast("double"), log1p(rain)))
    model_input = materialize(
        with_slot_stats.select(
            "hour",
            "slot",
            "usual",
            zeroifnull("slot_rides").alias("slot_rides"),
            try_divide("rides", "usual").alias("label"),
            features.alias("features"),
        )
    )
    train_df = model_input.filter(isnotnull("label"))
    if train_df.isEmpty():
        predictions = model_input.withColumn("prediction", lit(1.0))
    else:
        regression = GeneralizedLinearRegression(
            family="poisson", weightCol="usual", regParam=1e-3, tol=1e-3
        )
        predictions = regression.fit(train_df).transform(model_input)
    forecast = (col("usual") * col("prediction")).alias("city_forecast")
    return predictions.select("hour", "slot", "slot_rides", forecast)
