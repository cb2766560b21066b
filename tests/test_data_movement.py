"""Tests for the shuffle volume and disk I/O of loads, merges and imports."""

import uuid
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kickstand.months import Month
from kickstand.operators import sieve
from kickstand.operators.skew import ROWS_PER_SALT_SETTING
from kickstand.plans.demand.incremental import apply_changes
from kickstand.plans.demand.mart import DEMAND_LAYOUT
from kickstand.plans.quality.imports import ImportReport, import_checked
from kickstand.plans.trips.loading import LoadReport, load_months
from kickstand.scratch import materialize_as_parquet
from kickstand.session import sortable_splits
from kickstand.storage import ride_index
from kickstand.storage.lake import TripLake
from kickstand.storage.warehouse import TRIPS, Warehouse
from tests.builders import rows_of

JANUARY, FEBRUARY = Month(2025, 1), Month(2025, 2)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def warehouse(as_if_large, tmp_path) -> Warehouse:
    return Warehouse(as_if_large, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(warehouse) -> TripLake:
    return TripLake(warehouse.spark, warehouse.path("lake"))


@pytest.fixture
def rides(warehouse):
    def make_rides(start: int, end: int, archive_month: Month = JANUARY) -> DataFrame:
        started_at_expr = (
            "timestamp_ntz'2025-01-06 08:00:00' + make_dt_interval(int(id % 14))"
        )
        rides_df = warehouse.spark.range(start, end, numPartitions=2).selectExpr(
            "md5(string(id)) AS ride_id",
            "'classic_bike' AS rideable_type",
            f"{started_at_expr} AS started_at",
            f"{started_at_expr} AS ended_at",
            "'member' AS member_casual",
            f"{archive_month.year} AS file_year",
            f"{archive_month.month} AS file_month",
        )
        empty_df = warehouse.table(TRIPS).read([])
        return materialize_as_parquet(
            rides_df.unionByName(empty_df, allowMissingColumns=True)
        )

    return make_rides


def measure_stages(spark: SparkSession, func: Callable, *args) -> tuple[object, list]:
    """Call `func` and return its result and the stage metrics of the Spark jobs it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = func(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffled_rows(
    spark: SparkSession, func: Callable, *args
) -> tuple[object, int]:
    """Call `func` and return its result and the number of shuffle records written."""
    result, stages = measure_stages(spark, func, *args)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def measure_input_rows(
    spark: SparkSession, func: Callable, *args
) -> tuple[object, int]:
    """Call `func` and return its result and the number of rows read from files."""
    result, stages = measure_stages(spark, func, *args)
    return result, sum(stage.inputRecords() for stage in stages)


def count_rides_by_archive(warehouse: Warehouse) -> list[tuple]:
    return rows_of(warehouse.read(TRIPS).groupBy("loaded_month").count())


@pytest.mark.parametrize("blocks, most_candidates", [(1000, 450), (1, 4000)])
def test_bloom_filter_split_keeps_all_rows_without_false_negatives(
    as_if_large, monkeypatch, blocks, most_candidates
):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", blocks)
    df = as_if_large.range(4000).selectExpr("id", "int(nullif(id % 2000, 1)) AS key")
    keys_df = as_if_large.range(0, 2000, 10).toDF("key")
    non_matches, candidates = map(
        rows_of, sieve.split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert sorted(non_matches + candidates) == rows_of(df)
    assert all(key is None or key % 10 for _, key in non_matches)
    assert len(candidates) <= most_candidates


def test_load_does_not_shuffle_unchanged_rides(warehouse, lake, rides):
    warehouse.copy_rows(TRIPS, rides(0, 5000))
    archives_df = rides(0, 10).union(rides(4950, 5050, FEBRUARY))
    lake.publish(archives_df, [JANUARY, FEBRUARY])
    load_months(lake, warehouse, [JANUARY])
    report, shuffled_rows = measure_shuffled_rows(
        warehouse.spark, load_months, lake, warehouse, [FEBRUARY]
    )
    assert report == LoadReport(loaded=100, deleted=50)
    assert count_rides_by_archive(warehouse) == [
        (None, 4940),
        (202501, 10),
        (202502, 100),
    ]
    assert 0 < shuffled_rows < 1500


def test_load_scans_existing_partitions_twice_and_ranks_duplicates_once(
    warehouse, lake, rides
):
    months = [JANUARY, FEBRUARY]
    warehouse.copy_rows(TRIPS, rides(0, 5000))
    lake.publish(rides(4950, 5500).union(rides(5490, 5950, FEBRUARY)), months)
    report, input_rows = measure_input_rows(
        warehouse.spark, load_months, lake, warehouse, months
    )
    assert report == LoadReport(loaded=1000, deleted=50)
    assert count_rides_by_archive(warehouse) == [
        (None, 4950),
        (202501, 540),
        (202502, 460),
    ]
    assert warehouse.read(TRIPS).select("loaded_at").dropna().distinct().count() == 1
    index_build_reads = 3 * 5000
    partition_reads = 2 * 5000
    archive_reads = 11 * 1010
    assert 0 < input_rows < index_build_reads + partition_reads + archive_reads


def test_insert_only_load_keeps_existing_partition_files(warehouse, lake, rides):
    warehouse.copy_rows(TRIPS, rides(0, 100))
    original_files = warehouse.read(TRIPS).inputFiles()
    lake.publish(rides(100, 120), [JANUARY])
    assert load_months(lake, warehouse, [JANUARY]) == LoadReport(loaded=20)
    assert set(original_files) < set(warehouse.read(TRIPS).inputFiles())
    assert load_months(lake, warehouse, [JANUARY]) == LoadReport(loaded=20, deleted=20)
    assert count_rides_by_archive(warehouse) == [(None, 100), (202501, 20)]


def test_load_handles_empty_months_and_invalid_existing_rides(warehouse, lake, rides):
    null_id_df = rides(0, 2).withColumn("ride_id", lit(None).cast("string"))
    null_start_df = rides(20, 21).withColumn(
        "started_at", lit(None).cast("timestamp_ntz")
    )
    warehouse.copy_rows(
        TRIPS, rides(0, 10).union(rides(0, 10)).union(null_id_df).union(null_start_df)
    )
    lake.publish(rides(7, 12), [JANUARY, FEBRUARY])
    assert load_months(lake, warehouse, [FEBRUARY]) == LoadReport()
    assert load_months(lake, warehouse, [JANUARY]) == LoadReport(loaded=5, deleted=6)
    lake.publish(rides(20, 21, FEBRUARY), [FEBRUARY])
    with pytest.raises(ValueError, match="without a start time"):
        load_months(lake, warehouse, [FEBRUARY])
    assert count_rides_by_archive(warehouse) == [(None, 17), (202501, 5)]


@pytest.mark.parametrize(
    "rows_per_lane, in_place", [(10_000, True), (1_000_000, False)]
)
def test_table_rewrite_decides_on_shuffle_without_extra_scan(
    warehouse, rides, rows_per_lane, in_place
):
    warehouse.copy_rows(TRIPS, rides(0, 5000))
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SALT_SETTING, rows_per_lane)
    trips_table = Warehouse(session, warehouse.root).table(TRIPS)
    _, stages = measure_stages(
        session,
        trips_table.stage_scanned,
        trips_table.read(),
        None,
        trips_table.partitions(),
    )
    assert sum(stage.inputRecords() for stage in stages) == 5000
    assert sum(stage.shuffleWriteRecords() for stage in stages) == (
        0 if in_place else 5000
    )


def test_apply_changes_shuffles_mart_once(warehouse):
    def make_demand_df(start: int, end: int, departures: int) -> DataFrame:
        demand_df = warehouse.spark.range(start, end).selectExpr(
            "string(id) AS station_id",
            "timestamp_ntz'2025-01-06 08:00:00' AS hour",
            f"{departures}L AS departures",
        )
        return mart.read([]).unionByName(demand_df, allowMissingColumns=True)

    mart = warehouse.table(DEMAND_LAYOUT)
    mart.overwrite(make_demand_df(0, 1000, 1))
    change_type_expr = "CASE station_id WHEN '998' THEN 'delete' WHEN '999' THEN 'update' ELSE 'insert' END"
    changes_df = make_demand_df(998, 1001, 2).withColumn(
        "change_type", expr(change_type_expr)
    )
    for _ in range(2):
        _, shuffled_rows = measure_shuffled_rows(
            warehouse.spark, apply_changes, mart, changes_df
        )
        assert rows_of(mart.read()) == rows_of(
            make_demand_df(0, 998, 1).union(make_demand_df(999, 1001, 2))
        )
        assert 0 < shuffled_rows < 1100


def test_split_size_is_restored_after_last_overlapping_context_exits(spark):
    original_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    first_context = sortable_splits(spark)
    second_context = sortable_splits(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(32 << 20)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_size


def test_multi_month_load_compares_only_overlapping_rides(warehouse, lake, rides):
    months = [JANUARY, FEBRUARY]
    lake.publish(rides(0, 2510).union(rides(2500, 5000, FEBRUARY)), months)
    report, shuffled_rows = measure_shuffled_rows(
        warehouse.spark, load_months, lake, warehouse, months
    )
    assert report == LoadReport(loaded=5000)
    assert count_rides_by_archive(warehouse) == [(202501, 2500), (202502, 2500)]
    assert 0 < shuffled_rows < 5.5 * 5000


@pytest.mark.parametrize(
    "rows_per_lane, in_place", [(10_000, True), (1_000_000, False)]
)
def test_copy_shuffles_only_to_avoid_small_files(
    warehouse, rides, rows_per_lane, in_place
):
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SALT_SETTING, rows_per_lane)
    source_df = session.read.parquet(*rides(0, 5000).inputFiles())
    copy_rows = Warehouse(session, warehouse.root).copy_rows
    copied_rows, shuffled_rows = measure_shuffled_rows(
        session, copy_rows, TRIPS, source_df
    )
    assert (copied_rows, shuffled_rows < 100) == (5000, in_place)
    trips_table = warehouse.table(TRIPS)
    assert rows_of(trips_table.read()) == rows_of(source_df, *trips_table.schema.names)
    assert [
        trips_table.read([week]).count() for week in ("2025-01-06", "2025-01-13")
    ] == [2501, 2499]


def test_index_bucket_count_scales_with_table_size(warehouse, lake, rides, monkeypatch):
    monkeypatch.setattr(ride_index, "_RIDES_PER_BUCKET", 100)
    warehouse.copy_rows(TRIPS, rides(0, 1000))
    lake.publish(rides(990, 1010), [JANUARY])
    assert load_months(lake, warehouse, [JANUARY]) == LoadReport(loaded=20, deleted=10)
    assert warehouse.table(TRIPS).notes()["ride_index"]["buckets"] == 10


def test_ride_ids_are_compressed_on_disk(warehouse, lake, rides):
    lake.publish(rides(0, 5000), [JANUARY])
    load_months(lake, warehouse, [JANUARY])
    with ride_index.ride_index(warehouse.table(TRIPS)) as index:
        index_df = warehouse.spark.table(index.name)
        for df in (lake.read([JANUARY]), warehouse.read(TRIPS), index_df):
            id_chunks = [
                pq.read_metadata(file).row_group(0).column(0)
                for file in df.inputFiles()
            ]
            assert (
                0 < sum(chunk.total_compressed_size for chunk in id_chunks) < 5000 * 24
            )


def test_import_shuffles_keys_once_and_reshuffles_only_duplicates(warehouse, rides):
    distinct_df = rides(0, 5000)
    incoming_df = distinct_df.union(rides(0, 20))
    report, shuffled_rows = measure_shuffled_rows(
        warehouse.spark, import_checked, warehouse, TRIPS, incoming_df, "first"
    )
    assert report == ImportReport(stored=5000, refused=20)
    assert rows_of(warehouse.read(TRIPS), "ride_id") == rows_of(distinct_df, "ride_id")
    assert 0 < shuffled_rows < 6000
