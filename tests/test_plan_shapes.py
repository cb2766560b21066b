"""Test the physical plan properties that the jobs rely on at scale."""

import re
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kickstand.catalog import QUERIES
from kickstand.functions.clock import MINUTE
from kickstand.plans.demand import incremental, mart
from kickstand.plans.trips.cleaning import clean_rides
from kickstand.sources.messages import decode_status
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import ArchiveLines
from kickstand.storage.ride_index import ride_index
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.warehouse import SNAPSHOTS, STATIONS, TRIPS, bump_revisions
from tests.builders import (
    at_minute,
    make_snapshot,
    make_trip,
    parse_utc,
    collect_values,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_hourly_flow_reads_two_columns_per_scan_and_shuffles_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["hourly_flow"](spark, sample_dir))
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        2,
        2,
    ]
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_sum" in plan


def test_drain_window_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["minutes_to_empty"](spark, sample_dir))
    assert "GreaterThanOrEqual(observed_at" in plan
    assert "TakeOrderedAndProject" in plan


def test_lines_are_parsed_once_and_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        clean_rides(ArchiveLines(Tables(spark, sample_dir).trip_lines).rides())
    )
    assert plan.count("from_csv(") == 1
    assert "row_number(), 1, Partial" in plan


def test_status_decoder_codegen_fits_jit_method_size_limit(spark, sample_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    generated_code = plan_of(
        decode_status(Tables(session, sample_dir).messages), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_multi_month_refresh_codegen_fits_jit_method_size_limit(spark, data, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    warehouse = Tables(
        session, data.add(trips=[make_trip("a")]).data_dir
    ).trial_warehouse(TRIPS)
    mart.rebuild_mart(warehouse)
    months = [
        f"{year}-{month:02d}-01"
        for year in (2023, 2024, 2025)
        for month in range(1, 12)
    ]
    trips_table = warehouse.table(TRIPS)
    trips_table.publish(None, revisions=bump_revisions(trips_table, months))
    with patch.object(
        incremental, "mart_changes", wraps=incremental.mart_changes
    ) as mart_changes_spy:
        assert incremental.refresh_mart(warehouse).isEmpty()
    generated_code = plan_of(mart_changes_spy.call_args.args[1], "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize(
    "name",
    [
        "dockout_episodes",
        "drain_rule_backtest",
        "duplicate_ride_report",
        "station_daily_imbalance",
        "station_history_pages",
        "task_outcome_check",
        "top_destinations",
    ],
)
def test_reports_on_large_tables_avoid_single_partitions_and_table_broadcasts(
    as_if_large, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](as_if_large, awkward_dir))
    for plan_node in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
    ):
        assert plan_node not in plan
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput .*", plan)
    assert all("_lanes" in columns for columns in broadcast_inputs)


def test_mart_files_are_range_partitioned_by_station(as_if_large, sample_dir):
    data = Tables(as_if_large, sample_dir)
    table = data.trial_warehouse().table(mart.DEMAND_LAYOUT)
    table.overwrite(mart.build_demand_mart(data.trips, data.weather))
    files = table.read(["2025-01-01"]).inputFiles()
    station_stats = [
        pq.read_metadata(file).row_group(0).column(0).statistics for file in files
    ]
    ranges = sorted((stats.min, stats.max) for stats in station_stats)
    assert len(ranges) > 1
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(ranges))


def test_snapshot_lookup_prunes_to_batch_time_range(data, warehouse):
    in_range = [parse_utc("2025-01-02 23:50"), parse_utc("2025-01-03 00:05")]
    out_of_range = [
        parse_utc("2025-01-01 23:50"),
        parse_utc("2025-01-03 12:00"),
        parse_utc("2025-01-04"),
    ]
    stored_rows = [make_snapshot("stored", ts) for ts in [in_range[0], *out_of_range]]
    data.add(
        station_status_snapshots=[*stored_rows, make_snapshot("arrived", in_range[1])]
    )
    data.copy_into(warehouse, SNAPSHOTS)
    batch_df = data.snapshots.filter("station_id = 'arrived'")
    result_df = StoredSnapshots(warehouse).around(
        batch_df, "observed_at", before=30 * MINUTE
    )
    assert len(result_df.inputFiles()) == 2
    assert collect_values(result_df, "observed_at") == in_range


def test_snapshot_lookup_handles_batch_spanning_many_days(data, warehouse):
    timestamps = [at_minute(24 * 60 * day) for day in range(70)]
    data.add(station_status_snapshots=[make_snapshot("a", ts) for ts in timestamps])
    data.copy_into(warehouse, SNAPSHOTS)
    result_df = StoredSnapshots(warehouse).around(data.snapshots, "observed_at")
    assert collect_values(result_df, "observed_at") == timestamps


def test_warehouse_lookups_scan_only_recent_partitions(spark, sample_dir, plan_of):
    warehouse = Tables(spark, sample_dir).trial_warehouse(SNAPSHOTS, STATIONS)
    for name, expected_partitions in {
        "minutes_to_empty": 1,
        "station_history_lookup": 4,
    }.items():
        result_df = QUERIES[name](spark, warehouse.root)
        assert re.search(r"PartitionFilters: \[.*obs_date#\d+ >=", plan_of(result_df))
        assert (
            len({file.split("/")[-2] for file in result_df.inputFiles()})
            == expected_partitions
        )
        assert sorted(result_df.collect()) == sorted(
            QUERIES[name](spark, sample_dir).collect()
        )


def test_bucketed_ride_index_lookup_shuffles_only_incoming_ids(
    as_if_large, sample_dir, plan_of
):
    data = Tables(as_if_large, sample_dir)
    with ride_index(data.trial_warehouse(TRIPS).table(TRIPS)) as index:
        plan = plan_of(index.weeks_of(data.trips))
    assert "Bucketed: true" in plan and "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1
