from pathlib import Path
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from kickstand.operators.frames import create_literal_df
from kickstand.scratch import (
    keeping_last_step,
    new_scratch_path,
    get_checkpoint_dir,
    materialize_as_parquet,
)
from kickstand.storage.staging import ConcurrentWriteError, retry_on_conflict
from kickstand.storage.table import TableSpec, PartitionSpec
from kickstand.storage.topics import (
    ParquetTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from kickstand.storage.warehouse import Warehouse
from tests.builders import (
    NOON,
    rows_of,
    stopping_at_move,
    stopping_before,
    collect_values,
)

PARCELS = TableSpec(
    "parcels",
    "id int, town string",
    ("id",),
    PartitionSpec("part", lambda: col("town"), lanes=2),
    tracked=("id",),
)
MESSAGE_SCHEMA = (
    "turn int, topic string, logged_at timestamp, msg_key string, msg_value string"
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(PARCELS)


@pytest.fixture
def parcels(spark):
    return lambda *rows: create_literal_df(spark, rows, PARCELS.schema)


def test_insert_absent_skips_existing_keys(table, parcels):
    assert rows_of(table.read()) == []
    assert table.insert_absent(parcels((1, "a"))) == 1
    assert table.insert_absent(parcels((1, "a"), (2, "b"))) == 1
    assert table.insert_absent(parcels()) == 0
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]


def test_plain_parquet_readers_see_current_rows(spark, tmp_path, parcels):
    table = Warehouse(spark, str(tmp_path / "a path 100%")).table(PARCELS)
    table.write(parcels((1, "a"), (2, "b"), (3, "c")), progress=1)
    untouched_files = table.read(["b", "c"]).inputFiles()
    table.update(parcels((1, "b"), (4, "b")))

    expected = [(1, "b", "b"), (2, "b", "b"), (3, "c", "c"), (4, "b", "b")]
    assert rows_of(spark.read.parquet(table.path)) == rows_of(table.scan()) == expected
    duckdb_relation = duckdb.read_parquet(
        f"{table.path}/**/*.parquet", hive_partitioning=True
    )
    assert sorted(duckdb_relation.fetchall()) == expected
    assert set(untouched_files) < set(table.read().inputFiles())
    assert (table.greatest("id"), table.notes()["progress"]) == (4, 1)


def test_write_interrupted_before_commit_leaves_table_unchanged(table, parcels):
    table.overwrite(parcels((1, "a")))
    for injected_failure in (stopping_before(PARCELS), stopping_at_move(1)):
        with injected_failure:
            table.overwrite(parcels((2, "b")))
        assert (rows_of(table.read()), table.greatest("id")) == ([(1, "a")], 1)


@pytest.mark.parametrize("moves_made", range(2, 8))
def test_interrupted_commit_is_rolled_forward_by_next_reader(
    table, parcels, moves_made
):
    table.overwrite(parcels((1, "a")), progress=1)
    with stopping_at_move(moves_made):
        table.overwrite(parcels((2, "a"), (3, "b")), progress=2)
    assert (rows_of(table.read()), table.notes()["progress"]) == (
        [(2, "a"), (3, "b")],
        2,
    )


def test_rewrite_preserves_concurrently_appended_rows(table, parcels):
    table.write(parcels((1, "a")))
    before_append_df = table.read()
    table.write(parcels((2, "a")))
    table.write(parcels((3, "a")), replacing=before_append_df)
    assert collect_values(table.read(), "id") == [2, 3]


def test_conflicting_rewrite_raises_and_succeeds_on_retry(table, parcels):
    table.write(parcels((1, "a")))
    stale_df = table.read()
    table.overwrite(parcels((2, "a")))
    with pytest.raises(ConcurrentWriteError):
        table.write(parcels((3, "a")), stale_df)

    def increment_ids() -> None:
        df = next(attempt_dfs)
        table.write(df.withColumn("id", col("id") + 10), df)

    attempt_dfs = iter([stale_df, table.read()])
    retry_on_conflict(increment_ids)
    assert collect_values(table.read(), "id") == [12]


def test_compacts_only_partitions_above_file_count_threshold(table, parcels):
    for row in [(1, "a"), (2, "a"), (3, "a"), (4, "b"), (5, "b")]:
        table.write(parcels(row))
    table.merge_small_files(["a", "b"], tolerated=2)
    assert [len(table.read([partition]).inputFiles()) for partition in "ab"] == [1, 2]
    assert collect_values(table.read(), "id") == [1, 2, 3, 4, 5]


def test_parquet_topic_preserves_per_key_order_across_batches(as_if_large, tmp_path):
    topic = open_topic(as_if_large, str(tmp_path), "news")
    assert isinstance(topic, ParquetTopic)
    for seq_numbers in (range(30, 0, -1), [], range(31, 40)):
        messages = [(seq, "news", NOON, str(seq % 7), str(seq)) for seq in seq_numbers]
        acknowledged_df = topic.publish(
            create_literal_df(as_if_large, messages, MESSAGE_SCHEMA), ["turn"]
        )
        assert acknowledged_df.count() == len(seq_numbers)
    records = rows_of(topic.read(), "msg_key", "log_offset", "msg_value")
    assert [int(seq) for *_, seq in records] == sorted(
        range(1, 40), key=lambda seq: seq % 7
    )
    assert len({offset for _, offset, _ in records}) == 39


def test_messages_round_trip_through_kafka_records(spark):
    assert isinstance(open_topic(spark, "kafka://broker:9092", "news"), KafkaTopic)
    sent_df = create_literal_df(
        spark,
        [(1, "news", NOON, "0", "Café"), (2, "news", NOON, "1", None)],
        MESSAGE_SCHEMA,
    )
    broker_records_df = to_kafka_records(sent_df, ["turn"]).select(
        "topic",
        col("key").cast("binary"),
        col("value").cast("binary"),
        col("key").cast("int").alias("partition"),
        lit(5).cast("bigint").alias("offset"),
        lit(NOON).alias("timestamp"),
    )
    received_df = from_kafka_records(broker_records_df)
    assert rows_of(received_df.drop("log_offset")) == rows_of(sent_df.drop("turn"))
    assert len(set(collect_values(received_df, "log_offset"))) == 2


def test_keeping_last_step_deletes_only_its_own_intermediate_files(spark):
    input_df = materialize_as_parquet(spark.range(3))
    with keeping_last_step(spark):
        with keeping_last_step(spark):
            intermediate_df = materialize_as_parquet(input_df)
        result_df = materialize_as_parquet(intermediate_df.union(input_df))
    files = [
        df.inputFiles()[0].removeprefix("file://")
        for df in (input_df, intermediate_df, result_df)
    ]
    assert [Path(file).exists() for file in files] == [True, False, True]
    assert result_df.count() == 6


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_is_under_cluster_checkpoint_dir():
    scratch_path = new_scratch_path(
        make_mock_session("yarn", "hdfs:///checkpoints/"), "step"
    )
    assert scratch_path.startswith("hdfs:///checkpoints/step-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master, None))
