"""Tests that streaming results are the same regardless of batch boundaries and restarts."""

from datetime import timedelta
from itertools import batched, count
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kickstand.plans.status.retention import archive_old_days
from kickstand.plans.status.rollup import HOURLY_ROLLUP_LAYOUT, with_means
from kickstand.schemas import STATUS_TOPIC
from kickstand.sources.polls import TRACKED_FIELDS
from kickstand.sources.tables import Tables
from kickstand.storage.topics import ParquetTopic
from kickstand.storage.warehouse import SNAPSHOT_ARCHIVE, SNAPSHOTS, STATIONS, Warehouse
from kickstand.streaming import views
from kickstand.streaming.change_feed import (
    CHANGE_HEADERS_SCHEMA,
    LAST_GOOD_POLLS,
    POLL_OUTCOMES,
    publish_changes,
)
from kickstand.streaming.current_status import CURRENT_STATUS, maintain_current_status
from kickstand.streaming.feed_health import FEED_HEALTH, monitor_feed_health
from kickstand.streaming.quarantine import get_quarantine_spec
from kickstand.streaming.runner import Pace, consume_in_batches
from kickstand.streaming.silence_alerts import SILENCE_ALERTS, monitor_silences
from kickstand.streaming.status_consumer import ingest_status
from kickstand.streaming.task_events import (
    CONFIRMATIONS,
    TASK_EVENTS,
    consume_task_events,
    build_task_confirmations_view,
)
from tests.awkward_network import generate_edge_case_tables
from tests.builders import (
    make_message,
    at_minute,
    make_poll,
    make_status_record,
    rows_of,
    make_snapshot,
    stopping_before,
    parse_utc,
    collect_values,
)
from tests.comparison import assert_same_rows, run_reference_sql

EDGE_CASE_TABLES = generate_edge_case_tables()
MESSAGES = EDGE_CASE_TABLES["topic_messages"]
POLLS = sorted(
    EDGE_CASE_TABLES["status_polls"], key=lambda row: (row["polled_at"], row["poll_id"])
)


def split_into_three_batches(rows: list[dict]) -> list[tuple]:
    return list(batched(rows, len(rows) // 3 + 1))


def delete_last_commit(warehouse, consumer: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(warehouse.path("checkpoints", consumer, "commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_snapshots_and_views_match_reference_after_late_data_crashes_and_replays(
    data, warehouse
):
    data.add(stations=EDGE_CASE_TABLES["stations"]).copy_into(warehouse, STATIONS)
    downstream_views = [
        views.hourly_rollup(),
        views.build_ingest_rate_view(),
        views.dockout_alerts(),
        views.build_reporting_sessions_view(),
        views.build_region_dockouts_view(warehouse.table(STATIONS)),
        build_task_confirmations_view(),
    ]

    def ingest(messages: tuple = ()) -> None:
        ingest_status(
            warehouse,
            data.add(topic_messages=messages).stream("topic_messages"),
            downstream_views,
        )

    first, second, third = split_into_three_batches(MESSAGES)
    ingest(first)
    with stopping_before(views.ALERTS):
        ingest(second)
    ingest(third)
    delete_last_commit(warehouse, "status_consumer")
    ingest_status(warehouse, data.stream("topic_messages"), downstream_views)

    results = {
        "snapshot_ingest": warehouse.read(SNAPSHOTS),
        "stream_snapshot_rollup": with_means(warehouse.read(HOURLY_ROLLUP_LAYOUT)),
        "stream_ingest_rate": warehouse.read(views.INGEST_RATE),
        "stream_dockout_alerts": warehouse.read(views.ALERTS),
        "stream_reporting_sessions": views.merge_sessions_with_gaps(
            warehouse.read(views.SESSIONS)
        ),
        "stream_region_dockouts": warehouse.read(views.REGION_DOCKOUTS),
        "stream_task_confirmation": warehouse.read(CONFIRMATIONS).drop(
            "event_type", "aggregate_id", "bike_count"
        ),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df.toArrow(), run_reference_sql(name, data.data_dir))
    decoded = run_reference_sql("status_message_decode", data.data_dir).to_pylist()
    bad_offsets = sorted(
        row["log_offset"] for row in decoded if row["outcome"] == "bad"
    )
    assert (
        collect_values(warehouse.read(get_quarantine_spec(STATUS_TOPIC)), "log_offset")
        == bad_offsets
    )


def test_backlog_is_batched_by_offset_and_resumes_from_failed_batch(data, warehouse):
    data.add(topic_messages=[make_message(offset, None) for offset in (9, 2, 5, 7)])
    data.add(topic_messages=[make_message(offset, None) for offset in (8, 1, 3)])
    handled = []

    def handle(batch, batch_id: str) -> None:
        handled.append((batch_id, collect_values(batch, "log_offset")))
        if len(handled) == 2:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        consume_in_batches(
            data.stream("topic_messages"), warehouse, "test", handle, Pace(batch_rows=3)
        )
    consume_in_batches(
        data.stream("topic_messages"), warehouse, "test", handle, Pace(batch_rows=100)
    )
    assert [offsets for _, offsets in handled] == [[1, 2, 3], [5, 7, 8], [5, 7, 8], [9]]
    assert handled[1] == handled[2] and len({batch_id for batch_id, _ in handled}) == 3


def test_deduplication_keeps_lowest_offset_even_from_later_file(data, warehouse):
    for offset in (2, 1):
        data.add(
            topic_messages=[make_message(offset, make_status_record("a", bikes=offset))]
        )
    ingest_status(warehouse, data.stream("topic_messages"), pace=Pace(batch_rows=1))
    assert collect_values(warehouse.read(SNAPSHOTS), "num_bikes_available") == [1]


def test_report_from_1970_does_not_rewrite_other_session_partitions(data, warehouse):
    offsets = count()

    def ingest(*timestamps: str) -> set[str]:
        data.add(
            topic_messages=[
                make_message(next(offsets), make_status_record("a", parse_utc(ts)))
                for ts in timestamps
            ]
        )
        ingest_status(
            warehouse,
            data.stream("topic_messages"),
            [views.build_reporting_sessions_view()],
        )
        return set(warehouse.read(views.SESSIONS).inputFiles())

    assert ingest("2025-01-01 23:50", "2025-01-02 00:10", "2025-01-05") < ingest(
        "1970-01-01"
    )
    sessions = rows_of(
        views.merge_sessions_with_gaps(warehouse.read(views.SESSIONS)),
        "first_at",
        "reports",
    )
    assert [reports for _, reports in sessions] == [1, 2, 1]


@pytest.mark.parametrize("view", [views.hourly_rollup, views.dockout_alerts])
def test_report_rewrites_only_files_covering_its_time_of_day(
    as_if_large, data, tmp_path, view
):
    def ingest(warehouse_name: str) -> DataFrame:
        warehouse = Warehouse(as_if_large, str(tmp_path / warehouse_name))
        tables = Tables(as_if_large, data.data_dir)
        ingest_status(warehouse, tables.stream("topic_messages"), [view()])
        return warehouse.read(view().layout)

    def make_report(minute: int, bikes: int) -> dict:
        reported_at = parse_utc("2025-01-05") + timedelta(minutes=minute)
        return make_message(minute, make_status_record("a", reported_at, bikes=bikes))

    data.add(
        topic_messages=[
            make_report(minute, minute % 20) for minute in range(0, 23 * 60, 10)
        ]
    )
    files_before = set(ingest("stepwise").inputFiles())
    data.add(topic_messages=[make_report(22 * 60 + 25, 7)])
    updated_df = ingest("stepwise")
    assert (
        len(files_before) == 4 and len(files_before - set(updated_df.inputFiles())) == 1
    )
    assert rows_of(updated_df) == rows_of(ingest("at_once"))


def test_archived_report_is_not_reinserted(data, warehouse):
    archived_ts = parse_utc("2025-01-01 10:00")
    late_ts = parse_utc("2025-01-01 10:05")
    data.add(
        station_status_snapshots=[
            make_snapshot("a", archived_ts, bikes=1),
            make_snapshot("a"),
        ],
        topic_messages=[
            make_message(1, make_status_record("a", archived_ts, bikes=9)),
            make_message(2, make_status_record("a", late_ts, bikes=2)),
        ],
    ).copy_into(warehouse, SNAPSHOTS)
    archive_old_days(warehouse)
    ingest_status(warehouse, data.stream("topic_messages"), [views.hourly_rollup()])
    assert rows_of(
        warehouse.read(HOURLY_ROLLUP_LAYOUT), "hour", "reports", "max_bikes"
    ) == [
        (archived_ts, 2, 2),
        (at_minute(0), 1, 5),
    ]

    archive_old_days(warehouse)
    assert collect_values(warehouse.read(SNAPSHOT_ARCHIVE), "observed_at") == [
        archived_ts,
        late_ts,
    ]


def test_view_catches_up_after_skipped_run(data, warehouse):
    rollup = views.hourly_rollup()
    for offset, downstream_views in enumerate([[rollup], [], [rollup]]):
        data.add(
            topic_messages=[
                make_message(offset, make_status_record("a", at_minute(offset)))
            ]
        )
        ingest_status(warehouse, data.stream("topic_messages"), downstream_views)
    assert collect_values(warehouse.read(HOURLY_ROLLUP_LAYOUT), "reports") == [3]


def test_reports_with_min_and_max_timestamps_are_deduplicated(data, warehouse):
    boundary_timestamps = [0, 253_402_300_799]
    downstream_views = [views.dockout_alerts(), views.build_reporting_sessions_view()]
    for first_offset in (0, 2):
        reports = [
            make_status_record("a", last_reported=seconds)
            for seconds in boundary_timestamps
        ]
        data.add(
            topic_messages=[
                make_message(*args) for args in enumerate(reports, first_offset)
            ]
        )
        ingest_status(warehouse, data.stream("topic_messages"), downstream_views)
    assert (
        collect_values(warehouse.read(SNAPSHOTS), "last_reported")
        == boundary_timestamps
    )
    assert collect_values(warehouse.read(views.SESSIONS), "reports") == [1, 1]


def test_current_status_is_not_overwritten_by_older_reports(data, warehouse):
    snapshots = EDGE_CASE_TABLES["station_status_snapshots"]
    data.add(
        station_status_snapshots=[
            row
            for row in snapshots
            if row["observed_at"] <= parse_utc("2025-03-09 01:00")
        ]
    )
    for messages in split_into_three_batches(MESSAGES):
        data.add(topic_messages=messages[:50]).add(topic_messages=messages[50:])
        stream = data.stream("topic_messages", max_batch_files=1)
        assert (
            len(
                maintain_current_status(
                    warehouse, stream, data.snapshots
                ).recentProgress
            )
            > 1
        )
    assert_same_rows(
        warehouse.read(CURRENT_STATUS).toArrow(),
        run_reference_sql("stream_current_status", data.data_dir),
    )


def test_running_consumer_deduplicates_task_events(data, warehouse):
    query = consume_task_events(
        warehouse, data.stream("topic_messages"), Pace("1 second")
    )
    try:
        for messages in split_into_three_batches(MESSAGES):
            data.add(topic_messages=messages)
            query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(warehouse, "task_events")
    consume_task_events(warehouse, data.stream("topic_messages"))
    assert_same_rows(
        warehouse.read(TASK_EVENTS).toArrow(),
        run_reference_sql("task_event_consumer", data.data_dir),
    )


def test_change_feed_resumes_after_restarts(spark, data, warehouse):
    topic = ParquetTopic(spark, warehouse.path("topic"), CHANGE_HEADERS_SCHEMA)
    for polls in split_into_three_batches(POLLS):
        publish_changes(
            warehouse, data.add(status_polls=polls).stream("status_polls"), topic
        )
    published_df = topic.read().select(
        "feed_id",
        "poll_id",
        col("msg_key").alias("station_id"),
        *TRACKED_FIELDS,
        "msg_value",
    )
    assert_same_rows(
        published_df.toArrow(), run_reference_sql("change_messages", data.data_dir)
    )
    poll_log = warehouse.read(POLL_OUTCOMES).select("poll_id", "outcome").toArrow()
    assert_same_rows(
        poll_log,
        run_reference_sql("status_poll_log", data.data_dir).select(
            poll_log.column_names
        ),
    )


def test_polls_are_compared_with_previous_successful_poll(spark, data, warehouse):
    a = make_status_record("a")
    b = make_status_record("b")
    b_later = make_status_record("b", at_minute(1))
    polls = [
        make_poll(1, [a, b]),
        make_poll(2, [{**a, "is_renting": False}, b_later]),
        make_poll(3, [], http_status=503),
        make_poll(4, [a, {"name": "no id"}]),
        make_poll(5, [make_status_record("a", bikes=0), a]),
        make_poll(6, [a, b_later]),
        make_poll(7, []),
        make_poll(8, [a]),
    ]
    topic = ParquetTopic(spark, warehouse.path("topic"), CHANGE_HEADERS_SCHEMA)
    publish_changes(
        warehouse, data.add(status_polls=polls).stream("status_polls"), topic
    )
    assert rows_of(topic.read(), "poll_id", "msg_key") == [
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (6, "b"),
        (8, "a"),
    ]
    failed_df = warehouse.read(POLL_OUTCOMES).filter("outcome != 'ok'")
    assert rows_of(failed_df, "poll_id", "outcome") == [
        (3, "http_error"),
        (4, "bad_shape"),
    ]


def test_reports_from_out_of_order_polls_are_ingested(spark, data, warehouse):
    topic = ParquetTopic(spark, warehouse.path("topic"))
    for poll_ids in ([1, 4], [3, 2]):
        polls = [
            make_poll(
                n, [make_status_record("a", at_minute(n)), make_status_record("still")]
            )
            for n in poll_ids
        ]
        publish_changes(
            warehouse, data.add(status_polls=polls).stream("status_polls"), topic
        )
    delete_last_commit(warehouse, "change_feed")
    publish_changes(warehouse, data.stream("status_polls"), topic)
    ingest_status(warehouse, topic.stream())

    assert collect_values(topic.read(), "msg_key") == [*"aaaa", "still", "still"]
    assert collect_values(warehouse.read(POLL_OUTCOMES), "outcome") == ["ok"] * 4
    assert_same_rows(
        warehouse.read(SNAPSHOTS).toArrow(),
        run_reference_sql("live_status_end_to_end", data.data_dir),
    )


def test_republished_changes_do_not_duplicate_snapshots(spark, data, warehouse):
    topic = ParquetTopic(spark, warehouse.path("topic"))
    with stopping_before(LAST_GOOD_POLLS):
        publish_changes(
            warehouse, data.add(status_polls=POLLS[:9]).stream("status_polls"), topic
        )
    with stopping_before(SNAPSHOTS):
        ingest_status(warehouse, topic.stream())
    publish_changes(
        warehouse, data.add(status_polls=POLLS[9:]).stream("status_polls"), topic
    )
    ingest_status(warehouse, topic.stream())

    assert (
        topic.read().count()
        > run_reference_sql("change_messages", data.data_dir).num_rows
    )
    assert_same_rows(
        warehouse.read(SNAPSHOTS).toArrow(),
        run_reference_sql("live_status_end_to_end", data.data_dir),
    )


def test_feed_health_accumulates_across_restarts(data, warehouse):
    first, second, third = split_into_three_batches(POLLS)
    monitor_feed_health(warehouse, data.add(status_polls=first).stream("status_polls"))
    with stopping_before(FEED_HEALTH):
        monitor_feed_health(
            warehouse, data.add(status_polls=third).stream("status_polls")
        )
    monitor_feed_health(warehouse, data.add(status_polls=second).stream("status_polls"))
    assert_same_rows(
        warehouse.read(FEED_HEALTH).toArrow(),
        run_reference_sql("stream_feed_health", data.data_dir),
    )


def test_silence_alert_is_raised_once_log_time_passes_threshold(data, warehouse):
    def ingest_and_get_alerts(*events: tuple[str, int]) -> list[tuple]:
        data.add(
            topic_messages=[
                make_message(60 * minute, None, msg_key=key) for key, minute in events
            ]
        )
        monitor_silences(warehouse, data.stream("topic_messages"))
        return rows_of(warehouse.read(SILENCE_ALERTS))

    assert ingest_and_get_alerts(("quiet", 0), ("steady", 1), ("steady", 21)) == []
    assert ingest_and_get_alerts(("steady", 26), ("quiet", 27)) == [
        ("quiet", at_minute(0), at_minute(21))
    ]
    delete_last_commit(warehouse, "silence_alerts")
    assert len(ingest_and_get_alerts()) == 1


def test_future_dated_poll_does_not_drop_polls_from_other_feeds(data, warehouse):
    future_poll = make_poll(9, [], feed_id=2, polled_at=at_minute(3 * 24 * 60))
    failed_poll = make_poll(2, [], http_status=503)
    truncated_poll = make_poll(4, "{")
    for polls in (
        [make_poll(1, []), future_poll],
        [failed_poll],
        [make_poll(3, []), truncated_poll],
    ):
        monitor_feed_health(
            warehouse, data.add(status_polls=polls).stream("status_polls")
        )
    delete_last_commit(warehouse, "feed_health")
    monitor_feed_health(warehouse, data.stream("status_polls"))
    counts = rows_of(
        warehouse.read(FEED_HEALTH), "feed_id", "polls", "http_errors", "unreadable"
    )
    assert counts == [(1, 4, 1, 1), (2, 1, 0, 0)]


def test_silence_alerts_are_independent_of_arrival_order(data, warehouse):
    rng = Random(5)
    seconds = rng.sample(range(20_000), 50)
    messages = [
        make_message(second, None, msg_key=rng.choice("abc")) for second in seconds
    ]
    messages.insert(25, make_message(10**8, None, msg_key="far ahead"))
    for batch_index, batch in enumerate(batched(messages, 12)):
        data.add(topic_messages=batch)
        if batch_index == 1:
            with stopping_before(SILENCE_ALERTS):
                monitor_silences(warehouse, data.stream("topic_messages"))
        monitor_silences(warehouse, data.stream("topic_messages"))
        assert_same_rows(
            warehouse.read(SILENCE_ALERTS).toArrow(),
            run_reference_sql("stream_silence_alerts", data.data_dir),
        )


def test_stream_raises_on_missing_source_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Tables(spark, str(tmp_path)).stream("topic_messages")
