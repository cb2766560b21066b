"""Tests for message decoding and poll history. The malformed messages are synthetic."""

import json

import pytest

from kickstand.plans.feeds import queries
from kickstand.plans.feeds.changes import PollHistory
from kickstand.plans.feeds.health import build_poll_log, detect_station_anomalies
from kickstand.schemas import COUNT_COLUMNS, FLAG_COLUMNS, TASK_TOPIC
from kickstand.session import SETTINGS
from kickstand.sources.messages import decode_status, decode_task_events
from kickstand.sources.tables import Tables
from tests.builders import (
    make_message,
    make_poll,
    make_status_record,
    rows_of,
    parse_utc,
    collect_values,
)
from tests.comparison import assert_same_rows, run_reference_sql


def test_poll_reports_are_independent_of_slice_boundaries(spark, awkward_dir):
    history = PollHistory(Tables(spark, awkward_dir).polls, turns_per_slice=3)
    assert_same_rows(
        build_poll_log(history).toArrow(),
        run_reference_sql("status_poll_log", awkward_dir),
    )
    assert_same_rows(
        detect_station_anomalies(history).toArrow(),
        run_reference_sql("feed_station_anomalies", awkward_dir),
    )


def test_decode_status_validates_required_fields_and_types(data):
    cases = [
        (make_status_record("a", bikes=5.0), "ok"),
        (make_status_record("a", bikes=-1, extra={"nested": [1]}), "ok"),
        (None, "tombstone"),
        (make_status_record("a", bikes=None), "bad"),
        (make_status_record("a", bikes="5"), "bad"),
        (make_status_record("a", bikes=2**31), "bad"),
        (make_status_record("a", last_reported=-1), "bad"),
        (make_status_record("a", last_reported=10**18), "bad"),
        (make_status_record(7), "bad"),
        (json.dumps([make_status_record("a")]), "bad"),
        (json.dumps(make_status_record("a")) + "}", "bad"),
        (json.dumps(make_status_record("a")) + ',"end"', "bad"),
        ("null", "bad"),
        ("", "bad"),
    ]
    data.add(
        topic_messages=[
            make_message(offset, value) for offset, (value, _) in enumerate(cases)
        ]
    )
    decoded = rows_of(decode_status(data.messages), "log_offset", "outcome")
    assert [outcome for _, outcome in decoded] == [outcome for _, outcome in cases]


def test_missing_counts_default_to_zero_and_flags_to_false(data):
    data.add(
        topic_messages=[
            make_message(
                1, {"station_id": "a", "last_reported": 60, "is_renting": "false"}
            )
        ]
    )
    assert rows_of(
        decode_status(data.messages), "observed_at", *COUNT_COLUMNS, *FLAG_COLUMNS
    ) == [(parse_utc("1970-01-01 00:01"), 0, 0, 0, 0, 0, False, True, False)]


def test_task_event_requires_only_outbox_id(data):
    values = [
        {"outbox_id": 4.0, "payload": "none", "aggregate_id": "4"},
        {"outbox_id": "4"},
    ]
    data.add(
        topic_messages=[
            make_message(*offset_and_value, topic=TASK_TOPIC)
            for offset_and_value in enumerate(values)
        ]
    )
    decoded_df = decode_task_events(data.messages)
    assert rows_of(
        decoded_df, "outcome", "outbox_id", "aggregate_id", "station_id"
    ) == [
        ("bad", None, None, None),
        ("ok", 4, None, None),
    ]


@pytest.mark.parametrize(
    "query", [queries.status_message_decode, queries.status_poll_log]
)
def test_duplicate_json_keys_parse_with_default_session_config(spark, data, query):
    data.add(
        topic_messages=[
            make_message(
                1, '{"x": 1, "x": 2, ' + json.dumps(make_status_record("a"))[1:]
            )
        ],
        status_polls=[make_poll(1, '{"ttl": 5, "ttl": 6, "data": {"stations": []}}')],
    )
    session = spark.newSession()
    for config_key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(config_key)
    assert collect_values(query(session, data.data_dir), "outcome") == ["ok"]
