"""Tests for the ML models: holdout accuracy, data leakage and agreement with exact solutions."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, unix_micros

from kickstand.plans.learning import dockout_model, queries
from kickstand.plans.learning.demand_forecast import (
    compute_error_ratio,
    forecast_last_week,
)
from kickstand.sources.tables import Tables
from tests.builders import rows_of, make_trip, parse_utc, weather
from tests.comparison import assert_same_rows, run_sql, run_reference_sql


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_latest_ingest_time(data_dir: str):
    return run_reference_sql("latest_ingest", data_dir)[0][0].as_py()


def test_classifier_matches_or_beats_baselines_on_holdout_week(spark, sample_dir):
    labelled = (
        run_reference_sql("dockout_features", sample_dir)
        .to_pandas()
        .dropna(subset="label")
    )
    labelled = labelled.astype({"label": bool})
    cutoff = get_latest_ingest_time(sample_dir) - timedelta(days=7)
    scored = queries.dockout_classifier(spark, sample_dir).toArrow().to_pandas()
    holdout = labelled[labelled.observed_at > cutoff].merge(
        scored, validate="one_to_one"
    )
    assert len(holdout) == len(scored) == (labelled.observed_at > cutoff).sum()
    assert list(holdout.predicted) == list(holdout.probability >= 0.5)

    baseline_auc = compute_roc_auc(-holdout.bikes, holdout.label)
    assert compute_roc_auc(holdout.probability, holdout.label) >= baseline_auc - 0.01
    base_rate = labelled[
        labelled.observed_at <= cutoff - timedelta(minutes=30)
    ].label.mean()
    assert ((holdout.probability - holdout.label) ** 2).mean() < (
        (base_rate - holdout.label) ** 2
    ).mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    features_df = spark.createDataFrame(
        run_reference_sql("dockout_features", awkward_dir)
    )
    now = Tables(spark, awkward_dir).history.latest_ingest()
    is_holdout = unix_micros("observed_at") > now - dockout_model.HOLDOUT_PERIOD
    flipped_df = features_df.withColumn("label", col("label") != is_holdout)

    def train_and_predict(df, model_name: str) -> list[float]:
        scored_df = dockout_model.train_and_evaluate(
            df, now, str(tmp_path / model_name)
        )
        return [
            row[-1]
            for row in rows_of(scored_df, "station_id", "observed_at", "probability")
        ]

    original_probabilities = train_and_predict(features_df, "honest")
    assert original_probabilities and all(
        0 <= probability <= 1 for probability in original_probabilities
    )
    assert train_and_predict(flipped_df, "flipped") == pytest.approx(
        original_probabilities
    )


def test_live_stations_are_ranked_by_risk(spark, sample_dir):
    latest = run_sql(
        """SELECT station_id, max(observed_at) AS observed_at FROM station_status_snapshots
        SEMI JOIN (FROM stations WHERE valid_to IS NULL) USING (station_id) GROUP BY 1""",
        sample_dir,
    ).to_pandas()
    fresh = latest[
        latest.observed_at >= get_latest_ingest_time(sample_dir) - timedelta(minutes=20)
    ]
    live_features = (
        run_reference_sql("dockout_features", sample_dir).to_pandas().merge(fresh)
    )
    scores = queries.dockout_risk_scoring(spark, sample_dir).toArrow().to_pandas()
    assert len(scores.merge(live_features)) == len(scores) == len(live_features)

    ranked = scores.sort_values(["risk_score", "station_id"], ascending=[False, True])
    assert list(ranked.position) == list(range(1, len(scores) + 1))
    assert scores.risk_score.between(0, 1).all()
    low_stock = scores[scores.bikes <= 3]
    well_stocked = scores[scores.bikes >= 10]
    assert low_stock.risk_score.mean() > well_stocked.risk_score.mean()


def test_live_features_match_full_history_features(spark, any_dir):
    tables = Tables(spark, any_dir)
    freshness_cutoff = get_latest_ingest_time(any_dir) - timedelta(minutes=20)
    sources = tables.snapshots, tables.stations, tables.trips, tables.weather
    live_df = dockout_model.build_live_features(
        tables.history, *sources[1:], tables.history.latest_ingest()
    )
    expected = run_reference_sql("dockout_features", any_dir).filter(
        pc.field("observed_at") >= freshness_cutoff
    )
    assert expected.num_rows
    assert_same_rows(live_df.toArrow(), expected)


def test_forecast_beats_baseline_without_test_week_leakage(spark, sample_dir):
    forecast_df = queries.hourly_demand_forecast(spark, sample_dir)
    assert compute_error_ratio(forecast_df) <= 0.95

    departures = run_sql(
        "SELECT start_station_id, started_at FROM trips", sample_dir
    ).to_pandas()
    days = sorted(departures.started_at.dt.normalize().unique())
    is_train = departures.started_at < days[-7]
    train_counts = departures[is_train].start_station_id.value_counts()
    test_counts = departures[~is_train].start_station_id.value_counts()
    by_station = forecast_df.toPandas().groupby("station_id")
    assert by_station.hour.nunique().to_dict() == dict.fromkeys(
        train_counts.index, 7 * 24
    )
    assert (
        by_station.departures.sum().to_dict()
        == test_counts.reindex(train_counts.index, fill_value=0).to_dict()
    )
    baseline = train_counts / (24 * (len(days) - 7))
    assert by_station.baseline.max().to_dict() == pytest.approx(baseline.to_dict())

    tables = Tables(spark, sample_dir)
    test_week_df = tables.trips.where(col("started_at").cast("date") >= days[-7].date())
    doubled_forecast_df = forecast_last_week(
        tables.trips.union(test_week_df), tables.weather
    )
    before, after = (
        rows_of(df, "station_id", "hour", "predicted")
        for df in (forecast_df, doubled_forecast_df)
    )
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


def test_forecast_works_without_weather_or_weekend_training_data(spark, data):
    data.add(
        trips=[make_trip(f"r{day}", f"2025-01-{day} 08:00") for day in range(13, 21)]
    )
    predicted = (
        queries.hourly_demand_forecast(spark, data.data_dir).toPandas().predicted
    )
    assert len(predicted) == 7 * 24
    assert (predicted >= 0).all()
    assert predicted.sum() == pytest.approx(7, rel=0.01)


@pytest.mark.parametrize("starts", [[], ["0001-01-02", "2025-01-10", "9999-12-31"]])
def test_forecast_is_empty_without_training_days(spark, data, starts):
    data.add(trips=[make_trip(start, start) for start in starts])
    assert queries.hourly_demand_forecast(spark, data.data_dir).isEmpty()


def test_usage_clusters_have_low_within_cluster_variance(spark, sample_dir):
    departures = run_sql(
        "SELECT start_station_id, hour(started_at) AS hour FROM trips", sample_dir
    )
    counts = pd.crosstab(*(column.to_pandas() for column in departures.columns))
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        queries.station_usage_clusters(spark, sample_dir)
        .toPandas()
        .set_index("station_id")
    )
    assert actual.departures.to_dict() == counts.sum(axis=1).to_dict()
    assert actual.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()

    actual = actual.loc[profiles.index]
    centroids = profiles.groupby(actual.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_single_eligible_station_forms_singleton_cluster(spark, data):
    busy_station_trips = [
        make_trip(f"r{i}", f"2025-01-10 0{7 + i % 2}:00") for i in range(50)
    ]
    data.add(
        trips=[
            *busy_station_trips,
            make_trip("quiet", start_station_id="9"),
            make_trip("lost", start_station_id=None),
        ]
    )
    assert rows_of(queries.station_usage_clusters(spark, data.data_dir)) == [
        ("1", 50, 7, 0, 0.0)
    ]


@pytest.mark.parametrize("rains", [True, False])
def test_weather_sensitivity_matches_least_squares_or_is_null_if_singular(
    spark, data, rains
):
    rng = Random(3)
    days = [parse_utc(f"2025-01-{day:02d}") for day in range(1, 15)]
    readings = {day: (rng.uniform(-9, 9), rng.uniform(0, 4) * rains) for day in days}
    daily_ride_counts = {
        station_id: [rng.randrange(min_rides, 6) for _ in days]
        for station_id, min_rides in (("busy", 1), ("idle", 0))
    }
    trips = [
        make_trip(f"{station_id}{day}{i}", str(day.date()), start_station_id=station_id)
        for station_id, counts in daily_ride_counts.items()
        for day, count in zip(days, counts)
        for i in range(count)
    ]
    data.add(
        trips=[*trips, make_trip("no weather", "2025-02-01", start_station_id="busy")],
        weather_hourly=[
            weather(parse_utc("2025-02-01"), None),
            *(weather(day, *readings[day]) for day in days),
        ],
    )
    design_matrix = [(1, *readings[day], day.weekday() >= 5) for day in days]
    actual = rows_of(queries.station_weather_sensitivity(spark, data.data_dir))
    for row, (station_id, counts) in zip(
        actual, daily_ride_counts.items(), strict=True
    ):
        assert row[:3] == (station_id, len(days), sum(counts))
        expected_coefficients = pytest.approx(
            tuple(np.linalg.lstsq(design_matrix, counts)[0])
        )
        assert row[3:] == (expected_coefficients if rains else (None,) * 4)
