"""Tests for trip and weather ingestion and mart refresh, including restatements and failed runs."""

from unittest.mock import patch

import pytest

from kickstand.months import Month
from kickstand.plans.batch.flow import BatchFlow, MonthReport
from kickstand.plans.demand.incremental import apply_changes, refresh_mart
from kickstand.plans.demand.mart import (
    DEMAND_LAYOUT,
    build_demand_mart,
    build_local_time_demand_mart,
)
from kickstand.plans.demand.queries import staging_models_build
from kickstand.plans.quality.imports import import_checked
from kickstand.plans.trips.loading import QUARANTINED_RIDES_LAYOUT
from kickstand.plans.weather.backfill import (
    QUARANTINED_RESPONSES_LAYOUT,
    backfill_weather,
)
from kickstand.sources.trip_files import ArchiveLines
from kickstand.storage.lake import TripLake
from kickstand.storage.table import Table
from kickstand.storage.warehouse import TRIPS, WEATHER, bump_revisions
from tests.builders import (
    NOON,
    make_csv_file,
    at_minute,
    rows_of,
    make_snapshot,
    stopping_before,
    make_trip,
    parse_utc,
    collect_values,
    parse_naive,
    weather,
    make_weather_fetch,
)
from tests.comparison import assert_same_rows, run_reference_sql

JANUARY, FEBRUARY = Month(2025, 1), Month(2025, 2)


@pytest.fixture
def flow(spark, data, warehouse) -> BatchFlow:
    """Build a flow with four loaded rides and archives of updated, duplicate and new rides."""
    data.add(
        trips=[
            make_trip("kept", "2024-11-05 07:00"),
            make_trip("moved", "2024-12-31 23:00"),
            make_trip("same"),
            make_trip("untyped"),
        ],
        trip_csv_lines=[
            *make_csv_file(
                1,
                make_trip("moved", "2025-01-01 00:30"),
                make_trip("same"),
                make_trip("untyped", rideable_type=None),
                make_trip("new"),
            ),
            *make_csv_file(2, make_trip("new", end_station_id=None)),
        ],
        weather_hourly=[weather(parse_utc("2024-11-05 07:00"), 3.0)],
        weather_fetches=[make_weather_fetch(1, ["2024-11-05T07:00"], [4.0], [0.0])],
    ).copy_into(warehouse, TRIPS, WEATHER)
    lake = TripLake(spark, warehouse.path("lake"))
    return BatchFlow(
        ArchiveLines(data.trip_lines), data.weather_fetches, lake, warehouse
    )


def test_ingest_upserts_rides_by_id_after_interrupted_load(flow, warehouse):
    with stopping_before(TRIPS):
        flow.ingest_months([JANUARY])
    assert collect_values(warehouse.read(WEATHER), "temperature_c") == [4.0]

    assert flow.ingest_months([JANUARY, FEBRUARY]) == [
        MonthReport(
            2025,
            1,
            cleaned=4,
            set_aside=1,
            loaded=3,
            deleted=2,
            trips_after=5,
            weather_rows=1,
        ),
        MonthReport(
            2025,
            2,
            cleaned=1,
            set_aside=0,
            loaded=1,
            deleted=1,
            trips_after=5,
            weather_rows=0,
        ),
    ]
    assert rows_of(
        warehouse.read(TRIPS), "ride_id", "end_station_id", "loaded_month"
    ) == [
        ("kept", "2", None),
        ("moved", "2", 202501),
        ("new", None, 202502),
        ("same", "2", 202501),
        ("untyped", "2", None),
    ]
    assert collect_values(warehouse.read(QUARANTINED_RIDES_LAYOUT), "ride_id") == [
        "untyped"
    ]


def test_rerun_recovers_from_interruption_before_mart_write(flow, warehouse, data):
    with stopping_before(DEMAND_LAYOUT):
        flow.refresh_demand()
    assert collect_values(flow.refresh_demand(), "passed") == [None] * 2 + [True] * 14
    assert_same_rows(
        warehouse.read(DEMAND_LAYOUT).toArrow(),
        run_reference_sql("raw_to_demand_refresh", data.data_dir),
    )


def test_incremental_refresh_matches_full_rebuild(flow, warehouse, data):
    assert set(collect_values(refresh_mart(warehouse), "change_type")) == {"insert"}
    flow.ingest_months([JANUARY, FEBRUARY])
    changes = refresh_mart(warehouse)
    assert_same_rows(
        changes.toArrow(),
        run_reference_sql("demand_incremental_refresh", data.data_dir),
    )
    assert set(collect_values(changes, "change_type")) == {"insert", "update", "delete"}

    apply_changes(warehouse.table(DEMAND_LAYOUT), changes)
    assert refresh_mart(warehouse).isEmpty()
    rebuilt = build_demand_mart(warehouse.read(TRIPS), warehouse.read(WEATHER))
    assert rows_of(warehouse.read(DEMAND_LAYOUT)) == rows_of(rebuilt)


def test_refresh_rewrites_only_affected_partitions(flow, warehouse):
    refresh_mart(warehouse)
    mart = warehouse.table(DEMAND_LAYOUT)
    unaffected_files = mart.read(["2024-11-01", "2024-12-01"]).inputFiles()
    flow.ingest_months([FEBRUARY])
    assert rows_of(refresh_mart(warehouse), "station_id", "departures") == [("1", 3)]
    assert set(unaffected_files) < set(mart.read().inputFiles())


def test_refresh_recomputes_only_hours_in_revised_months(data, warehouse):
    refresh_mart(warehouse)
    data.add(
        trips=[
            make_trip("into", "2024-11-30 23:55"),
            *[make_trip("twice", "2024-12-31 23:55")] * 2,
            make_trip("out", "2025-01-31 23:50"),
            make_trip("between", "2025-02-28 12:00"),
            make_trip("endless", "2025-03-01 00:00", ended_at=None),
            make_trip(None, "2025-03-31 23:00", start_station_id=None),
        ]
    )
    trips = warehouse.table(TRIPS)
    revisions = bump_revisions(
        trips, ["2024-12-01", "2025-01-01", "2025-03-01", "+10000-01-01"]
    )
    trips.write(
        data.trips.selectExpr("*", "int(null) AS loaded_month"), revisions=revisions
    )
    assert rows_of(refresh_mart(warehouse), "hour", "departures", "arrivals") == [
        (parse_naive("2024-12-01 00:00"), 0, 1),
        (parse_naive("2024-12-31 23:00"), 2, 0),
        (parse_naive("2025-01-01 00:00"), 0, 2),
        (parse_naive("2025-01-31 23:00"), 1, 0),
        (parse_naive("2025-03-01 00:00"), 1, 0),
        (parse_naive("2025-03-31 23:00"), 0, 1),
    ]


def test_upsert_replaces_ride_imported_after_initial_load(flow, warehouse, data):
    flow.ingest_months([FEBRUARY])
    external_trips = data.add(trips=[make_trip("late", "2023-05-05 07:00")]).trips
    assert import_checked(warehouse, TRIPS, external_trips, "second") == (1, 4)
    flow.archives = ArchiveLines(
        data.add(trip_csv_lines=make_csv_file(2, make_trip("late"))).trip_lines
    )
    flow.ingest_months([FEBRUARY])
    assert collect_values(
        warehouse.read(TRIPS).filter("ride_id = 'late'"), "loaded_month"
    ) == [202502]


def test_weather_backfill_keeps_latest_entry_and_preserves_loaded_at(data, warehouse):
    hour_1, hour_2, hour_3 = (f"2025-01-01T0{hour}:00" for hour in (1, 2, 3))
    data.add(
        weather_hourly=[weather(parse_utc(hour_1), 9.0, 9.0)],
        weather_fetches=[
            make_weather_fetch(
                1,
                [hour_1, hour_2, "soon", hour_3],
                [None, 1.0, 1.0, 1.0],
                ["wet", 1.0, 1.0],
            ),
            make_weather_fetch(2, [hour_2, hour_2], [2.0, 3], [0.5, 0.0]),
            make_weather_fetch(3, [hour_1], [5.0], None),
            make_weather_fetch(4, [], [], [], body='{"hourly": {"ti'),
        ],
    ).copy_into(warehouse, WEATHER)
    for _ in range(2):
        assert backfill_weather(warehouse, data.weather_fetches) == 4
        assert rows_of(warehouse.read(WEATHER)) == [
            (parse_utc(hour_1), None, None, NOON),
            (parse_utc(hour_2), 3.0, 0.0, at_minute(1)),
        ]
    quarantined = rows_of(
        warehouse.read(QUARANTINED_RESPONSES_LAYOUT), "fetch_id", "problem"
    )
    assert quarantined == [(3, "missing_list"), (4, "bad_json")]


def test_multi_month_weather_load_writes_once_and_matches_sequential_loads(spark, data):
    def make_flow() -> BatchFlow:
        warehouse = data.trial_warehouse(WEATHER)
        lake = TripLake(spark, warehouse.path("lake"))
        return BatchFlow(
            ArchiveLines(data.trip_lines), data.weather_fetches, lake, warehouse
        )

    hour_1, hour_2, hour_3 = (f"2025-01-31T0{hour}:00" for hour in (1, 2, 3))
    # This truncated response is synthetic test data.
    truncated = make_weather_fetch(9, [], [], [], body='{"hourly": {"ti')
    data.add(
        weather_hourly=[weather(parse_utc(hour_1), 9.0, 9.0)],
        weather_fetches=[
            *[
                make_weather_fetch(
                    1, [hour_1, hour_2], [None, 1.0], [0.0, 0.0], fetch_month=2
                )
            ]
            * 2,
            make_weather_fetch(2, [hour_1, hour_2, hour_3], [2.0] * 3, [0.5] * 3),
            make_weather_fetch(3, [hour_3], [3.0], [0.0], fetched_at=None),
            make_weather_fetch(4, [hour_1], [4.0], [0.0], fetch_month=None),
            make_weather_fetch(5, [], [], [], body=None),
            *[truncated, truncated | {"fetch_month": 2}] * 2,
            *[truncated | {"fetch_id": None, "fetch_month": month} for month in (1, 2)],
        ],
    )
    months = [FEBRUARY, JANUARY, Month(2025, 3), FEBRUARY]
    batched_flow = make_flow()
    sequential_flow = make_flow()
    with patch.object(
        Table, "publish", autospec=True, side_effect=Table.publish
    ) as publish:
        reports = batched_flow.ingest_months(months)
    assert [report.weather_rows for report in reports] == [4, 4, 0, 4]
    assert reports == [sequential_flow.ingest_months([month])[0] for month in months]
    assert batched_flow.ingest_months([]) == []
    for layout in (WEATHER, QUARANTINED_RESPONSES_LAYOUT):
        assert rows_of(batched_flow.warehouse.read(layout)) == rows_of(
            sequential_flow.warehouse.read(layout)
        )
    assert [call.args[0].layout for call in publish.call_args_list].count(WEATHER) == 1


def test_staging_models_exclude_load_metadata_columns(spark, data):
    data.add(
        trips=[make_trip("a")],
        station_status_snapshots=[make_snapshot("a")],
        weather_hourly=[weather(NOON)],
    )
    staging_models_build(spark, data.data_dir)
    for view in ("stg_trips", "stg_station_status_snapshots", "stg_weather_hourly"):
        assert spark.table(view).count() == 1
        assert not {"loaded_at", "ingested_at", "last_reported"} & set(
            spark.table(view).columns
        )


def test_departures_and_arrivals_are_bucketed_by_their_own_hour(data):
    data.add(
        trips=[
            make_trip("crossing", "2025-01-10 08:55"),
            make_trip("undocked", end_station_id=None),
        ],
        weather_hourly=[
            weather(parse_utc("2025-01-10 08:30"), 2.0),
            weather(parse_utc("2025-01-10 08:10")),
        ],
    )
    assert rows_of(build_demand_mart(data.trips, data.weather)) == [
        ("1", parse_naive("2025-01-10 08:00"), 2, 0, -2, 1.0, 0.0),
        ("2", parse_naive("2025-01-10 09:00"), 0, 1, 1, None, None),
    ]


def test_local_time_weather_join_handles_half_hour_utc_offset(data):
    readings = [
        weather(parse_utc(f"2025-01-10 0{hour}:00"), float(hour)) for hour in (2, 3, 4)
    ]
    data.add(
        trips=[make_trip("a", "2025-01-10 08:00", end_station_id=None)],
        weather_hourly=readings,
    )
    local_mart = build_local_time_demand_mart(data.trips, data.weather, "Asia/Kolkata")
    assert rows_of(local_mart, "hour_utc", "temperature_c") == [
        (parse_utc("2025-01-10 02:30"), 3.0)
    ]
