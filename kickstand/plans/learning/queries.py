"""Feature, model training and evaluation queries over a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.learning import (
    demand_forecast,
    dockout_model,
    features,
    station_traits,
)
from kickstand.scratch import materialize, new_scratch_path
from kickstand.sources.tables import Tables

log = logging.getLogger(__name__)


def dockout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the labelled dock-out features: time, weather, drain rate and demand.

    Returns one row per snapshot of a renting station with bikes. The label is true if the station
    was observed empty in the next 30 minutes.
    """
    data = Tables(spark, data_dir)
    table = data.trial_warehouse().table(features.FEATURES_LAYOUT)
    table.overwrite(_load_features(data))
    return table.read()


def drain_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the minutes-to-empty rule against observed dock-outs.

    This is the baseline that a trained model has to beat, per alert threshold and hour of the day.
    """
    return features.backtest_drain_rule(
        features.build_stock_features(Tables(spark, data_dir).snapshots)
    )


def dockout_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a dock-out model on all but the last week, and classify that week.

    The split is by time, since a random split would leak data between adjacent snapshots.
    Precision and recall on the holdout week are logged.
    """
    data = Tables(spark, data_dir)
    features_df = materialize(_load_features(data))
    now = data.history.latest_ingest()
    return dockout_model.train_and_evaluate(
        features_df, now, new_scratch_path(spark, "dockout-model")
    )


def dockout_risk_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank live stations with a saved dock-out model, or train one on all history if not given."""
    data = Tables(spark, data_dir)
    features_df = materialize(_load_features(data))
    if model_path is None:
        model_path = new_scratch_path(spark, "dockout-model")
        dockout_model.train(features_df).save(model_path)
    model = dockout_model.DockoutModel.load(model_path)
    table = data.trial_warehouse().table(dockout_model.RISK_SCORES_LAYOUT)
    now = data.history.latest_ingest()
    table.overwrite(
        dockout_model.score_live_stations(
            model, features_df, data.snapshots, data.stations, now
        )
    )
    return table.read()


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly departures for the last week, training on earlier weeks.

    The output includes the actual `departures` and a constant `baseline` to evaluate `predicted`.
    """
    data = Tables(spark, data_dir)
    forecast = materialize(demand_forecast.forecast_last_week(data.trips, data.weather))
    log.info(
        "squared error of the forecast relative to the baseline: %s",
        demand_forecast.compute_error_ratio(forecast),
    )
    return forecast


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their hourly departure profile.

    Stations in a cluster run empty at similar hours, so crews can rebalance them the same way.
    """
    return station_traits.cluster_stations_by_usage(Tables(spark, data_dir).trips)


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of temperature, rain and weekends on each station's daily departures.

    Coefficients are in departures per day, and null if the weather does not vary enough for a fit.
    """
    data = Tables(spark, data_dir)
    return station_traits.fit_weather_sensitivity(data.trips, data.weather)


def _load_features(data: Tables) -> DataFrame:
    return features.build_features(
        data.snapshots, data.stations, data.trips, data.weather
    )
