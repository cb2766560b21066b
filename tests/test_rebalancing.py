"""Tests for rebalancing forecasts and crew plans."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from kickstand import plain_sql
from kickstand.functions.geo import place
from kickstand.operators.frames import create_literal_df
from kickstand.plans.demand.queries import station_stock_targets
from kickstand.plans.rebalancing import queries, tours
from kickstand.plans.rebalancing.driving import RoutingConfig
from kickstand.plans.rebalancing.replay import replay_without_rebalancing
from kickstand.plans.rebalancing.risk import (
    assess_station_risk,
    compute_station_outlook,
)
from kickstand.plans.rebalancing.tours import plan_crew_tours
from kickstand.sources.tables import Tables
from tests.brute_force import (
    plan_greedy_moves,
    plan_nearest_neighbour_tour,
    replay_events,
)
from tests.builders import (
    depot,
    metres,
    at_minute,
    rows_of,
    make_snapshot,
    make_station,
    task,
    van,
)
from tests.comparison import run_sql, run_reference_sql


def get_station_outlook(data: Tables):
    return compute_station_outlook(data.history, data.history.latest_ingest())


def test_drain_rate_counts_only_decreases_within_window(spark, data):
    bikes_by_minute = {0: 50, 1: 10, 10: 6, 20: 8, 30: 6}
    draining_snapshots = [
        make_snapshot("a", at_minute(minute), bikes)
        for minute, bikes in bikes_by_minute.items()
    ]
    data.add(
        station_status_snapshots=[
            *draining_snapshots,
            make_snapshot("calm", at_minute(5)),
            make_snapshot("gone"),
        ]
    )
    assert rows_of(queries.minutes_to_empty(spark, data.data_dir)) == [
        (1, "a", 6, -0.2, 30.0),
        (2, "calm", 5, None, None),
    ]


def test_transfer_plan_matches_sequential_greedy_allocation(spark, any_dir):
    columns = ["metres", "position", "donor_id", "station_id", "need", "spare_bikes"]
    pairs = run_reference_sql("donor_pairs", any_dir).select(columns).to_pylist()
    expected = plan_greedy_moves([tuple(pair.values()) for pair in pairs])
    assert expected
    assert rows_of(queries.bike_transfer_plan(spark, any_dir)) == expected


def assert_nearest_neighbour_tours(tours_df, data_dir: str) -> None:
    at_risk_pdf = run_sql(
        f"""SELECT coalesce(ranking.region_id, '(none)') AS region_id, station_id, lat, lon
        FROM ({plain_sql.load_statement("station_risk_ranking")}) ranking
        JOIN ({plain_sql.load_statement("current_stations")}) USING (station_id)
        WHERE abs(lat) <= 90 AND abs(lon) <= 180
        ORDER BY position""",
        data_dir,
    ).to_pandas()
    expected = []
    for region, stops in at_risk_pdf.groupby("region_id"):
        tour = plan_nearest_neighbour_tour(
            list(zip(stops.station_id, zip(stops.lat, stops.lon)))
        )
        expected += [(region, *stop) for stop in tour]
    assert expected
    assert rows_of(tours_df.drop("risk")) == expected


def test_crew_visit_order_matches_nearest_neighbour_tour(spark, any_dir):
    assert_nearest_neighbour_tours(queries.crew_visit_order(spark, any_dir), any_dir)


def test_tours_are_independent_of_stops_per_spark_task(spark, awkward_dir):
    data = Tables(spark, awkward_dir)
    tours_df = plan_crew_tours(
        assess_station_risk(get_station_outlook(data), data.stations), reach=3
    )
    assert_nearest_neighbour_tours(tours_df, awkward_dir)


def test_large_region_tour_is_planned_in_one_pass(spark):
    rng = Random(1)
    stops = [
        (str(n), n, 40 + rng.random() / 5, -74 + rng.random() / 5)
        for n in range(16_000)
    ]
    risk_df = create_literal_df(
        spark, stops, "station_id string, urgency int, lat double, lon double"
    )
    extra_cols = {"place": place(), "risk": lit("empty"), "region_id": lit("all")}
    with patch.object(tours, "_walk_on", wraps=tours._walk_on) as walk_spy:
        tour = rows_of(
            plan_crew_tours(risk_df.withColumns(extra_cols)), "stop_no", "station_id"
        )
    assert walk_spy.call_count == 1
    assert [stop_no for stop_no, _ in tour] == list(range(1, 16_001))
    locations = [stops[int(station_id)][2:] for _, station_id in tour]
    for i in range(0, 15_999, 1000):
        distances = [
            metres(locations[i], unvisited) for unvisited in locations[i + 1 :]
        ]
        assert distances[0] == min(distances)


def load_locations(data_dir: str) -> dict:
    """Return the (lat, lon) of each current station and each depot, keyed by id."""
    stations_sql = f"SELECT station_id AS id, lat, lon FROM ({plain_sql.load_statement('current_stations')})"
    tables = [
        run_sql(sql, data_dir)
        for sql in (stations_sql, "SELECT depot_id AS id, * FROM van_depots")
    ]
    return {
        row["id"]: (row["lat"], row["lon"])
        for table in tables
        for row in table.to_pylist()
    }


def test_van_routes_account_for_all_bikes_and_are_feasible(spark, any_dir):
    plan_pdf = queries.van_route_plan(spark, any_dir).toPandas()
    config = RoutingConfig()
    open_tasks = run_sql(
        "FROM rebalance_tasks WHERE status IN ('pending', 'in_progress')", any_dir
    )
    requested_bikes = {row["id"]: row["bike_count"] for row in open_tasks.to_pylist()}
    assert plan_pdf.groupby("task_id").bike_count.sum().to_dict() == requested_bikes
    assert list(plan_pdf.van_id.notna()) == list(
        plan_pdf.outcome.isin(["on_time", "late", "at_depot"])
    )

    now = run_reference_sql("latest_ingest", any_dir)[0][0].as_py()
    locations = load_locations(any_dir)
    vans_by_id = {
        row["van_id"]: row for row in run_sql("FROM vans", any_dir).to_pylist()
    }
    assert plan_pdf.van_id.nunique() > 1
    for van_id, route in plan_pdf.sort_values("stop_no").groupby("van_id"):
        vehicle = vans_by_id[van_id]
        start_minute, end_minute = (
            (vehicle[column] - now).total_seconds() / 60
            for column in ("shift_start", "shift_end")
        )
        assert list(route.stop_no) == list(range(len(route)))
        assert route.outcome.iloc[0] == route.outcome.iloc[-1] == "at_depot"
        stops = [
            locations[station_id or vehicle["depot_id"]]
            for station_id in route.station_id
        ]
        assert list(route.leg_metres) == [0, *map(metres, stops, stops[1:])]
        driving_minutes = route.leg_metres.cumsum() / config.metres_per_minute
        arrivals = (
            max(start_minute, 0)
            + driving_minutes
            + route.stop_no * config.minutes_per_stop
        )
        assert list(route.arrival_minute) == pytest.approx(list(arrivals))
        assert arrivals.max() <= end_minute + 1e-6
        assert list(route.outcome == "late") == list(
            route.arrival_minute > route.deadline_minute
        )

        load_delta = route.bike_count.where(route.action == "pickup", -route.bike_count)
        assert (route.load_after.diff() == load_delta)[load_delta.notna()].all()
        assert route.load_after.between(0, vehicle["capacity"]).all()


def test_van_routes_are_shorter_than_one_round_trip_per_visit(spark, sample_dir):
    plan_pdf = queries.van_route_plan(spark, sample_dir).toPandas()
    locations = load_locations(sample_dir)
    visits_pdf = plan_pdf[plan_pdf.outcome.isin(["on_time", "late"])]
    depot_distances = [
        metres(locations[visit.depot_id], locations[visit.station_id])
        for visit in visits_pdf.itertuples()
    ]
    assert plan_pdf.leg_metres.sum() < 0.7 * 2 * sum(depot_distances)
    assert visits_pdf.task_id.nunique() > 0.8 * plan_pdf.task_id.nunique()


def test_van_route_is_optimal_for_collinear_stations(spark, data):
    positions = (3, 1, 5, 7, 6, 2, 4)
    data.add(
        stations=[
            make_station(n, str(n), lat=40 + 0.002 * n, lon=-74.0) for n in positions
        ],
        rebalance_tasks=[
            task(task_id, station_id=str(n), bike_count=1)
            for task_id, n in enumerate(positions)
        ],
        van_depots=[depot(1)],
        vans=[van(1)],
    )
    plan_pdf = queries.van_route_plan(spark, data.data_dir).toPandas()
    assert plan_pdf.leg_metres.sum() == pytest.approx(
        2 * metres((40, -74), (40.014, -74)), abs=5
    )


def test_large_task_is_split_into_visits_until_shift_ends(spark, data):
    data.add(
        stations=[
            make_station(1, "a", lat=40.0, lon=-74.0),
            make_station(2, "far", lat=45.0, lon=-74.0),
        ],
        station_status_snapshots=[make_snapshot("a")],
        rebalance_tasks=[
            task(1, bike_count=90),
            task(2, station_id="far"),
            task(3, bike_count=0),
        ],
        van_depots=[depot(1), depot(2, 45.0)],
        vans=[van(1, shift_end=at_minute(20)), van(2, 2, capacity=0)],
    )
    plan_df = queries.van_route_plan(spark, data.data_dir).dropna(subset="task_id")
    assert rows_of(plan_df, "task_id", "bike_count", "outcome") == [
        *[(1, 20, "on_time")] * 3,
        (1, 30, "no_time"),
        (2, 3, "no_depot"),
        (3, 0, "invalid"),
    ]


def load_events_by_station(data_dir: str) -> dict[str, list[tuple]]:
    """Return chronologically ordered (moved_at, departed) events, keyed by station number."""
    movements_pdf = (
        run_reference_sql("movements", data_dir)
        .to_pandas()
        .sort_values(["moved_at", "departed"])
    )
    return {
        key: list(zip(group.moved_at, group.departed))
        for key, group in movements_pdf.groupby("station")
    }


def load_stations_by_number(data_dir: str) -> dict[str, dict]:
    current_stations = run_sql(
        "FROM stations WHERE valid_to IS NULL ORDER BY id", data_dir
    )
    return {row["short_name"]: row for row in current_stations.to_pylist()}


def reference_replay(data_dir: str) -> list[tuple]:
    stations_by_number = load_stations_by_number(data_dir)
    return [
        (number, capacity, *replay_events(events, capacity, capacity // 2))
        for number, events in sorted(load_events_by_station(data_dir).items())
        if (capacity := stations_by_number.get(number, {}).get("capacity") or 0) > 0
    ]


def test_replay_matches_sequential_simulation(spark, sample_dir):
    replay_df = queries.no_rebalancing_replay(spark, sample_dir)
    assert rows_of(replay_df) == reference_replay(sample_dir)


def test_replay_is_independent_of_chunk_size(as_if_large, awkward_dir):
    data = Tables(as_if_large, awkward_dir)
    replay_df = replay_without_rebalancing(
        data.trips, data.stations, moments_per_stretch=7
    )
    assert rows_of(replay_df) == reference_replay(awkward_dir)


def test_self_sufficient_stock_target_covers_90_percent_of_days(spark, sample_dir):
    numbers_by_id = {
        row["station_id"]: number
        for number, row in load_stations_by_number(sample_dir).items()
    }
    events_by_station = load_events_by_station(sample_dir)
    targets = (
        station_stock_targets(spark, sample_dir).where("self_sufficient").collect()
    )
    assert targets
    for target in targets:
        events_by_day = {}
        for moved_at, departed in events_by_station[numbers_by_id[target.station_id]]:
            if (moved_at.weekday() >= 5) == target.weekend:
                events_by_day.setdefault(moved_at.date(), []).append(
                    (moved_at, departed)
                )
        replays = [
            replay_events(events, target.capacity, target.opening_bikes)
            for events in events_by_day.values()
        ]
        covered_share = sum(
            first_refusal is None for *_, first_refusal, _ in replays
        ) / len(events_by_day)
        assert (
            covered_share == pytest.approx(target.covered_share)
            and covered_share >= 0.9
        )
