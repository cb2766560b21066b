"""Logistic regression model that predicts whether a station runs empty within 30 minutes."""

import logging
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    log1p,
    pi,
    sin,
    try_divide,
    when,
)

from kickstand.functions.clock import DAY, timestamp_literal, micros_to_local
from kickstand.operators.frames import create_literal_df
from kickstand.operators.ranking import with_global_row_number
from kickstand.plans.learning.features import LABEL_WINDOW, build_features
from kickstand.plans.rebalancing.risk import DRAIN_WINDOW
from kickstand.plans.stations.dimension import current_stations
from kickstand.plans.status.timeline import MAX_REPORT_GAP
from kickstand.scratch import materialize
from kickstand.storage.snapshots import SnapshotHistory
from kickstand.storage.table import TableSpec

log = logging.getLogger(__name__)

HOLDOUT_PERIOD = 7 * DAY
ALERT_PROBABILITY = 0.5

DockoutModel = GeneralizedLinearRegressionModel

RISK_SCORES_LAYOUT = TableSpec(
    "dockout_risk_scores",
    """station_id string, observed_at timestamp, bikes int, bikes_lost_30m bigint,
    risk_score double, position bigint""",
    ("station_id",),
)


class ClassificationMetrics(NamedTuple):
    rows: int
    precision: float | None
    recall: float | None
    mean_squared_error: float | None


def _feature_columns() -> list[Column]:
    """Return the model's feature expressions.

    Risk drops steeply over the first few bikes, so the count gets several nonlinear transforms.
    """
    bikes = col("bikes")
    bikes_lost = col("bikes_lost_30m")
    hour_angle = col("hour_of_day") * pi() / 12
    return [
        F.log(bikes),
        1 / bikes,
        log1p(bikes_lost),
        bikes_lost / (bikes_lost + bikes),
        sin(hour_angle),
        cos(hour_angle),
        col("weekday") >= 6,
        when(F.abs("temperature_c") < 100, col("temperature_c") / 10).otherwise(0),
        coalesce(col("precipitation_mm") > 0, lit(False)),
        log1p("prev_departures"),
        log1p("prev_arrivals"),
    ]


def _assemble_vector(columns: list[Column]) -> Column:
    return array_to_vector(array(*[column.cast("double") for column in columns])).alias(
        "inputs"
    )


def train(features: DataFrame) -> DockoutModel:
    """Fit the model on labelled rows using distributed iteratively reweighted least squares."""
    labelled = features.filter(isnotnull("label"))
    examples = labelled.select(
        _assemble_vector(_feature_columns()),
        col("label").cast("double"),
        lit(1.0).alias("weight"),
    )
    # A weak prior for each class keeps the fit finite when the data has only one class or is empty.
    prior = create_literal_df(
        features.sparkSession, [(0.0, 0.01), (1.0, 0.01)], "label double, weight double"
    )
    prior_examples = prior.select(
        _assemble_vector([lit(0)] * len(_feature_columns())), "label", "weight"
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="inputs",
        weightCol="weight",
        predictionCol="probability",
        regParam=1e-4,
        tol=1e-2,
    )
    return regression.fit(materialize(examples.union(prior_examples)))


def with_probability(model: DockoutModel, features: DataFrame) -> DataFrame:
    """Add the predicted `probability` of running empty to each feature row."""
    return model.transform(
        features.select("*", _assemble_vector(_feature_columns()))
    ).drop("inputs")


def split_by_time(features: DataFrame, now: int) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into a training set and a holdout set covering the last week.

    A gap of one label window prevents holdout data from leaking into the training labels.
    """
    labelled = features.filter(isnotnull("label"))
    cutoff = now - HOLDOUT_PERIOD
    return (
        labelled.filter(col("observed_at") <= timestamp_literal(cutoff - LABEL_WINDOW)),
        labelled.filter(col("observed_at") > timestamp_literal(cutoff)),
    )


def classify(model: DockoutModel, features: DataFrame) -> DataFrame:
    """Return the label, predicted probability and predicted class of each feature row."""
    predicted = (col("probability") >= ALERT_PROBABILITY).alias("predicted")
    return with_probability(model, features).select(
        "station_id", "observed_at", "label", "probability", predicted
    )


def evaluate_predictions(predictions: DataFrame) -> ClassificationMetrics:
    """Compute precision, recall and mean squared error. A metric is None if its divisor is zero."""
    true_positives = count_if(col("predicted") & col("label"))
    metrics = predictions.agg(
        count("*"),
        try_divide(true_positives, count_if("predicted")),
        try_divide(true_positives, count_if("label")),
        avg(F.pow(col("probability") - col("label").cast("double"), 2)),
    )
    return ClassificationMetrics(*metrics.first())


def train_and_evaluate(features: DataFrame, now: int, model_path: str) -> DataFrame:
    """Train on all but the last week, save the model to a new path, and classify that week."""
    train_df, holdout_df = split_by_time(features, now)
    model = train(train_df)
    model.save(model_path)
    predictions = classify(model, holdout_df)
    log.info(
        "saved %s; on the held-out week: %s",
        model_path,
        evaluate_predictions(predictions),
    )
    return predictions


def score_live_stations(
    model: DockoutModel,
    features: DataFrame,
    snapshots: DataFrame,
    stations: DataFrame,
    now: int,
) -> DataFrame:
    """Rank by risk the current stations whose latest snapshot is fresh and has a feature row."""
    is_fresh = col("observed_at") >= timestamp_literal(now - MAX_REPORT_GAP)
    latest_snapshots = (
        snapshots.filter(is_fresh)
        .groupBy("station_id")
        .agg(F.max("observed_at").alias("observed_at"))
    )
    live_stations = latest_snapshots.join(
        current_stations(stations), "station_id", "left_semi"
    )
    live_features = features.filter(is_fresh).join(
        live_stations, ["station_id", "observed_at"]
    )
    scored = with_probability(model, live_features).select(
        "station_id",
        "observed_at",
        "bikes",
        "bikes_lost_30m",
        col("probability").alias("risk_score"),
    )
    return with_global_row_number(scored, [desc("risk_score"), "station_id"])


def build_live_features(
    history: SnapshotHistory,
    stations: DataFrame,
    trips: DataFrame,
    weather: DataFrame,
    now: int,
) -> DataFrame:
    """Build feature rows for fresh snapshots, reading only the required lookback window."""
    freshness_cutoff = now - MAX_REPORT_GAP
    recent_snapshots = history.between(freshness_cutoff - DRAIN_WINDOW + 1)
    # One day exceeds any time zone offset plus the features' lookback.
    trip_cutoff = micros_to_local(lit(freshness_cutoff - DAY))
    recent_trips = trips.filter(
        (col("started_at") > trip_cutoff) | (col("ended_at") > trip_cutoff)
    )
    features = build_features(recent_snapshots, stations, recent_trips, weather)
    return features.filter(col("observed_at") >= timestamp_literal(freshness_cutoff))
