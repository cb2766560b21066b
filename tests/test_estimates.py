"""Tests that compare approximate queries with exact results."""

import numpy as np
import pytest

from kickstand.plans.status.queries import station_lag_quantiles
from kickstand.plans.trips import queries as trips
from tests.brute_force import solve_stationary_distribution
from tests.builders import rows_of
from tests.comparison import run_sql


def fetch_sorted_tuples(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(f"{sql} ORDER BY ALL", data_dir).to_pylist()
    ]


def assert_quantiles(
    estimates: tuple, probabilities: tuple, values: list[float]
) -> None:
    """Assert that the quantile estimates are sorted and each has a rank error of at most 1%."""
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert min(values) <= estimate <= max(values)
        assert np.less(values, estimate).mean() <= probability + 0.01
        assert np.less_equal(values, estimate).mean() >= probability - 0.01


def test_lag_quantiles(spark, any_dir):
    expected = fetch_sorted_tuples(
        """SELECT station_id, list((epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6)
        FROM station_status_snapshots GROUP BY 1""",
        any_dir,
    )
    actual = rows_of(station_lag_quantiles(spark, any_dir))
    for row, (station_id, lags) in zip(actual, expected, strict=True):
        assert row[:3] == (station_id, len(lags), max(lags))
        assert_quantiles(row[3:], (0.5, 0.95, 0.99), lags)


def test_duration_quantiles(spark, any_dir):
    expected = fetch_sorted_tuples(
        """SELECT rideable_type, member_casual, hour(started_at),
            list(round((epoch_us(ended_at) - epoch_us(started_at)) / 1e6))
        FROM trips WHERE end_station_id IS NOT NULL GROUP BY 1, 2, 3""",
        any_dir,
    )
    actual = rows_of(trips.trip_duration_quantiles(spark, any_dir))
    for row, (*group_key, durations) in zip(actual, expected, strict=True):
        assert row[:4] == (*group_key, len(durations))
        assert_quantiles(row[4:], (0.5, 0.9, 0.99), durations)


def test_distinct_routes(spark, any_dir):
    expected = fetch_sorted_tuples(
        """WITH routed AS (
            SELECT started_at::DATE AS day, start_station_id AS a, end_station_id AS b
            FROM trips WHERE a IS NOT NULL AND b IS NOT NULL
        )
        SELECT today.day, count(*), count(DISTINCT a), count(DISTINCT (a, b)), (
            SELECT count(DISTINCT (a, b)) FROM routed WHERE day BETWEEN today.day - 6 AND today.day
        ) AS week
        FROM routed today GROUP BY today.day""",
        any_dir,
    )
    actual = rows_of(trips.rolling_distinct_routes(spark, any_dir))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:2] == expected_row[:2]
        assert row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_bike_drift_matches_stationary_distribution(spark, any_dir):
    routes = fetch_sorted_tuples(
        """SELECT start_station_id AS a, end_station_id AS b, count(*)
        FROM trips WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b""",
        any_dir,
    )
    actual = rows_of(trips.bike_drift_steady_state(spark, any_dir))
    steady_state = {station: share for station, share, _ in actual}
    assert steady_state == pytest.approx(
        solve_stationary_distribution(routes), rel=0.001
    )
    assert sum(steady_state.values()) == pytest.approx(1)
    total_rides = sum(ride_count for *_, ride_count in routes)
    for station, _, departure_share in actual:
        departures = sum(
            ride_count for origin, _, ride_count in routes if origin == station
        )
        assert departure_share == pytest.approx(departures / total_rides)
