"""Tests for task intake and the outbox relay, covering retries, failed deliveries and crashes."""

import json
from collections import Counter
from unittest.mock import patch

import pytest

from kickstand.operators.frames import create_literal_df
from kickstand.plans.rebalancing.proposals import propose_tasks
from kickstand.plans.tasks.intake import (
    QUARANTINED_REQUESTS_LAYOUT,
    IntakeReport,
    ingest_requests,
)
from kickstand.plans.tasks.relay import (
    ACKNOWLEDGEMENTS_LAYOUT,
    Backoff,
    RelayReport,
    RelayTimeout,
    relay_continuously,
    recover_published_status,
    relay,
)
from kickstand.schemas import TASK_TOPIC
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.table import Table
from kickstand.storage.topics import ParquetTopic
from kickstand.storage.warehouse import OUTBOX, PENDING, SNAPSHOTS, TASKS
from kickstand.streaming.queries import task_completion, task_flow_end_to_end
from kickstand.streaming.runner import Pace
from kickstand.streaming.status_consumer import ingest_status
from kickstand.streaming.task_events import (
    TASK_EVENTS,
    consume_task_events,
    task_completions,
)
from kickstand.streaming.task_requests import consume_task_requests
from tests.builders import (
    make_outbox_event,
    make_message,
    at_minute,
    make_status_record,
    rows_of,
    make_snapshot,
    make_station,
    stopping_before,
    task,
    make_task_request,
    collect_values,
)
from tests.comparison import assert_same_rows, run_reference_sql


class FlakySink:
    """Fake sink that rejects each key `refusals[key]` times and records the batches it receives."""

    def __init__(self, failures_by_key: dict[str, int]):
        self.refusals = Counter(failures_by_key)
        self.batches = []

    def publish(self, messages, order):
        keys = [key for *_, key in rows_of(messages, *order, "msg_key")]
        self.batches.append(keys)
        acknowledged = [(key,) for key in keys if self.refusals[key] <= 0]
        self.refusals.subtract(keys)
        return create_literal_df(messages.sparkSession, acknowledged, "msg_key string")


def get_pending_ids(warehouse) -> list[int]:
    return collect_values(warehouse.table(OUTBOX).read([PENDING]), "id")


@pytest.mark.parametrize("stop", [TASKS, OUTBOX], ids=lambda layout: layout.name)
def test_each_new_task_gets_exactly_one_event_after_crash(data, warehouse, stop):
    requests = [
        make_task_request(1, "key", bike_count=0),
        make_task_request(2, "key", bike_count=7, received_at=at_minute(9)),
        make_task_request(3, "key", bike_count=4),
        make_task_request(4, "KEY"),
        make_task_request(5, "task-1"),
    ]
    data.add(rebalance_tasks=[task(1)], task_requests=requests * 2)
    data.copy_into(warehouse, TASKS, OUTBOX)
    with stopping_before(stop):
        ingest_requests(warehouse, data.task_requests)
    ingest_requests(warehouse, data.task_requests)
    assert ingest_requests(warehouse, data.task_requests) == IntakeReport(0, 0)

    tasks = rows_of(warehouse.read(TASKS), "id", "idempotency_key", "bike_count")
    assert tasks == [(1, "task-1", 3), (2, "key", 4), (3, "KEY", 2)]
    events = rows_of(warehouse.table(OUTBOX).read([PENDING]), "aggregate_id", "payload")
    assert [(task_id, json.loads(payload)) for task_id, payload in events] == [
        (2, {"station_id": "a", "action": "pickup", "bike_count": 4}),
        (3, {"station_id": "a", "action": "pickup", "bike_count": 2}),
    ]
    assert collect_values(warehouse.read(QUARANTINED_REQUESTS_LAYOUT), "problem") == [
        "bad_bike_count"
    ]


def test_at_risk_station_gets_only_one_proposed_task(data, warehouse):
    data.add(
        stations=[make_station(1, "a"), make_station(2, "b")],
        station_status_snapshots=[
            make_snapshot(station_id, bikes=0, docks=9) for station_id in "ab"
        ],
        rebalance_tasks=[task(1, station_id="a", status="in_progress")],
    ).copy_into(warehouse, TASKS)
    with stopping_before(OUTBOX):
        propose_tasks(warehouse, data.history, data.stations)
    assert propose_tasks(warehouse, data.history, data.stations) == 0
    proposed_df = warehouse.read(TASKS).filter("created_here")
    assert rows_of(proposed_df, "id", "station_id", "action", "bike_count") == [
        (2, "b", "dropoff", 4)
    ]
    assert collect_values(warehouse.read(OUTBOX), "aggregate_id") == [2]


def test_failed_events_are_retried_with_backoff_without_blocking_others(
    data, warehouse
):
    outbox = [
        make_outbox_event(1, event_type="unheard.of"),
        make_outbox_event(2),
        make_outbox_event(3),
        make_outbox_event(4, created_at=at_minute(0)),
        make_outbox_event(5, published_at=at_minute(6)),
    ]
    data.add(outbox=outbox).copy_into(warehouse, OUTBOX)
    sink = FlakySink({"4": 5, "2": 1})
    with patch(
        "kickstand.plans.tasks.relay.time", **{"monotonic.return_value": 0}
    ) as mock_time:
        report = relay(
            warehouse, sink, batch_size=2, backoff=Backoff(first=1, longest=4)
        )
    assert report == RelayReport(published=3, retried=6, unroutable=1)
    assert sink.batches == [["4", "2"], ["3"], ["4", "2"], *[["4"]] * 4]
    assert [call.args[0] for call in mock_time.sleep.call_args_list] == [1, 1, 2, 4, 4]
    assert get_pending_ids(warehouse) == [1]

    assert relay(warehouse, sink) == RelayReport(0, 0, unroutable=1)
    assert collect_values(warehouse.read(OUTBOX), "id") == [1, 2, 3, 4, 5]


def test_relay_times_out_when_sink_stays_unavailable(data, warehouse):
    data.add(outbox=[make_outbox_event(1)]).copy_into(warehouse, OUTBOX)
    with patch.object(FlakySink, "publish", side_effect=ConnectionError("no broker")):
        with pytest.raises(RelayTimeout):
            relay(warehouse, FlakySink({}), backoff=Backoff(first=0.1, timeout=1))
    assert get_pending_ids(warehouse) == [1]


def test_continuous_relay_picks_up_new_events(data, warehouse):
    cycles = relay_continuously(warehouse, FlakySink({}), pause=0)
    assert next(cycles).published == 0
    ingest_requests(
        warehouse, data.add(task_requests=[make_task_request(1, "key")]).task_requests
    )
    assert [next(cycles).published, next(cycles).published] == [1, 0]


def test_multi_batch_relay_rewrites_outbox_once(data, warehouse):
    data.add(outbox=[make_outbox_event(event_id) for event_id in range(500)]).copy_into(
        warehouse, OUTBOX
    )
    sink = FlakySink({})
    original_stage = Table.stage
    staged_writes = []

    def spy_stage(table, rows):
        staged_writes.append(original_stage(table, rows))
        return staged_writes[-1]

    with patch.object(Table, "stage", spy_stage):
        with stopping_before(ACKNOWLEDGEMENTS_LAYOUT, after=2):
            relay(warehouse, sink, batch_size=100)
        assert relay(warehouse, sink, batch_size=100).published == 500
    assert sum(map(len, sink.batches)) == 600
    assert sum(staged.row_count for staged in staged_writes) == 600 + 500 + 300


@pytest.mark.parametrize("recovers, deliveries", [(False, 2), (True, 1)])
def test_crash_between_publish_and_acknowledgement_loses_no_events(
    data, warehouse, recovers, deliveries
):
    data.add(outbox=[make_outbox_event(1)]).copy_into(warehouse, OUTBOX)
    topic = ParquetTopic(warehouse.spark, warehouse.path("topic"))
    with stopping_before(ACKNOWLEDGEMENTS_LAYOUT):
        relay(warehouse, topic)
    assert get_pending_ids(warehouse) == [1]

    if recovers:
        assert recover_published_status(warehouse, topic.read()) == 1
    relay(warehouse, topic)
    assert get_pending_ids(warehouse) == []
    assert topic.read().count() == deliveries
    consume_task_events(warehouse, topic.stream())
    consumed = rows_of(
        warehouse.read(TASK_EVENTS), "outbox_id", "station_id", "created_at"
    )
    assert consumed == [(1, "a", at_minute(1))]


def test_confirmed_task_completes_and_allows_new_proposal_for_station(data, warehouse):
    data.add(
        stations=[make_station(1, "a")],
        station_status_snapshots=[make_snapshot("a", bikes=0, docks=8)],
    )
    data.copy_into(warehouse, SNAPSHOTS)
    history = StoredSnapshots(warehouse)
    topic = ParquetTopic(warehouse.spark, warehouse.path("topic"))

    def ingest_and_get_tasks(*reports: tuple[int, int]) -> list[tuple]:
        messages = [
            make_message(
                60 * minute,
                make_status_record("a", at_minute(minute), bikes, 8 - bikes),
            )
            for minute, bikes in reports
        ]
        combined_stream = (
            data.add(topic_messages=messages)
            .stream("topic_messages")
            .union(topic.stream())
        )
        ingest_status(warehouse, combined_stream, [task_completions(warehouse)])
        return rows_of(warehouse.read(TASKS), "id", "status", "completed_at")

    assert propose_tasks(warehouse, history, data.stations) == 1
    relay(warehouse, topic)
    assert ingest_and_get_tasks((5, 0)) == [(1, "pending", None)]
    assert propose_tasks(warehouse, history, data.stations) == 0
    with stopping_before(TASKS):
        ingest_and_get_tasks((20, 4), (90, 0))
    assert ingest_and_get_tasks() == [(1, "completed", at_minute(20))]
    assert (
        ingest_and_get_tasks((10, 5))
        == ingest_and_get_tasks()
        == [(1, "completed", at_minute(10))]
    )
    assert propose_tasks(warehouse, history, data.stations) == 1


def test_task_completion_matches_reference_sql_on_edge_cases(spark, awkward_dir):
    completion_df = task_completion(spark, awkward_dir)
    assert not completion_df.dropna(subset="completed_at").isEmpty()
    assert_same_rows(
        completion_df.toArrow(), run_reference_sql("task_completion", awkward_dir)
    )


def test_batched_task_flow_does_not_reuse_ids_found_only_in_topic(spark, data):
    orphan_event = {
        "outbox_id": 3,
        "aggregate_id": 7,
        "payload": {"station_id": "first"},
    }
    data.add(
        outbox=[make_outbox_event(1), make_outbox_event(2)],
        topic_messages=[
            make_message(5, orphan_event, topic=TASK_TOPIC),
            make_message(6, {**orphan_event, "outbox_id": 1}, topic=TASK_TOPIC),
        ],
        task_requests=[make_task_request(n, "key", bike_count=n) for n in (3, 1, 2, 1)],
    )
    consumed_df = task_flow_end_to_end(spark, data.data_dir, batch_rows=2)
    columns = "outbox_id", "aggregate_id", "idempotency_key", "station_id", "bike_count"
    assert rows_of(consumed_df, *columns) == [
        (1, 7, None, "first", None),
        (2, 2, None, "a", None),
        (3, 7, None, "first", None),
        (4, 8, "key", "a", 1),
    ]


def test_request_stream_recovers_from_crash_between_task_and_outbox_writes(
    data, warehouse
):
    data.add(task_requests=[make_task_request(n, f"key-{n % 2}") for n in range(3)])
    with stopping_before(OUTBOX, after=1):
        consume_task_requests(
            warehouse, data.stream("task_requests"), Pace(batch_rows=1)
        )
    consume_task_requests(warehouse, data.stream("task_requests"))
    assert rows_of(warehouse.read(TASKS), "id", "created_at") == [
        (1, at_minute(0)),
        (2, at_minute(1)),
    ]
    assert collect_values(warehouse.read(OUTBOX), "aggregate_id") == [1, 2]
