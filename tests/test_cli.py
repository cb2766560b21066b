"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
import shlex

import pytest

from kickstand.catalog import QUERIES
from kickstand.cli import main
from kickstand.storage.warehouse import OUTBOX
from kickstand.streaming.current_status import CURRENT_STATUS
from kickstand.streaming.feed_health import FEED_HEALTH
from kickstand.streaming.silence_alerts import SILENCE_ALERTS
from kickstand.streaming.task_events import TASK_EVENTS
from tests.builders import (
    CSV_HEADER,
    make_csv_file,
    csv_line,
    make_outbox_event,
    at_minute,
    make_poll,
    make_status_record,
    make_station_fetch,
    make_task_request,
    make_trip,
    collect_values,
    make_weather_fetch,
)


@pytest.fixture
def run(spark, warehouse, data, tmp_path, capsys):
    """Run a CLI command and return its parsed JSON output; bare path options get test paths."""
    default_paths = {
        "--warehouse": warehouse.root,
        "--data": data.data_dir,
        "--lake": tmp_path / "lake",
        "--topics": tmp_path / "topics",
        "--model": tmp_path / "model",
        "--trip-files": tmp_path,
    }

    def run_command(command: str, status: int = 0) -> list[dict]:
        argv = [
            f"{arg}={default_paths[arg]}" if arg in default_paths else arg
            for arg in shlex.split(command)
        ]
        assert main(argv) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_batch_pipeline_from_raw_files_to_station_demand(run, data, tmp_path):
    trips = [
        make_trip("new"),
        make_trip("odd", rideable_type="tandem", end_station_id="1"),
    ]
    (tmp_path / "202501-rides.csv").write_text(
        "\n".join([CSV_HEADER, *map(csv_line, trips)])
    )
    data.add(
        trips=[make_trip("old")],
        weather_fetches=[make_weather_fetch(1, ["2025-01-10T08:00"], [2.5], [0])],
    )
    ingest_command = (
        "ingest-month --warehouse --data --lake --trip-files --year 2025 --month"
    )

    assert run("verify-models --warehouse", status=1) == []
    assert run("import-tables --warehouse --data")[0] == {
        "table": "trips",
        "stored": 1,
        "refused": 0,
    }
    assert run("build-mart --warehouse") == [{"rows": 2}]
    assert len(run("verify-models --warehouse")) == 16
    assert run(f"{ingest_command} 13", status=1) == []
    assert run(f"{ingest_command} 1 --step clean") == [{"cleaned": 2}]
    assert run(f"{ingest_command} 1 --step load") == [
        {"set_aside": 0, "loaded": 2, "deleted": 0}
    ]
    assert run(f"{ingest_command} 1")[0]["trips_after"] == 3
    assert run("update-mart --warehouse") == [{"changes": 2}]
    (demand,) = run("demand-history --warehouse --station 1")
    assert (demand["departures"], demand["arrivals"], demand["temperature_c"]) == (
        3,
        1,
        2.5,
    )
    run("verify-models --warehouse", status=1)
    duration_sql = "SELECT sum(duration_seconds) AS seconds FROM stg_trips"
    assert run(f"run-sql --warehouse --statement '{duration_sql}'") == [
        {"seconds": 1800}
    ]


def test_status_pipeline_from_polls_to_published_tasks(run, data, warehouse):
    data.add(
        station_info_fetches=[
            make_station_fetch(-9, [{"station_id": "a", "name": "Pier"}])
        ],
        status_polls=[
            make_poll(
                minute,
                [
                    make_status_record(
                        "a", at_minute(minute), 10 - 4 * minute, 4 * minute
                    )
                ],
            )
            for minute in (0, 1, 2)
        ],
        task_requests=[make_task_request(1, "by hand")],
    )
    assert run("refresh-stations --warehouse --data")[0]["opened"] == 1
    assert [row["name"] for row in run("list-stations --warehouse")] == ["Pier"]
    run("publish-changes --warehouse --data --topics")
    run("consume-status --warehouse --topics --view alerts confirmations completions")
    first_page = run("status-history --warehouse --station a --size 2")
    (oldest_row,) = run(
        f"status-history --warehouse --station a --cursor {first_page[0]['next_cursor']}"
    )
    assert [row["num_bikes_available"] for row in [*first_page, oldest_row]] == [
        2,
        6,
        10,
    ]
    run("status-history --warehouse --station unheard-of", status=1)

    (at_risk,) = run(f"run-query --name station_risk_ranking --data={warehouse.root}")
    assert (at_risk["risk"], at_risk["minutes_left"]) == ("empty", 7.5)
    assert run("train-model --warehouse --model")[0]["rows"] == 2
    assert run("score-stations --warehouse --model") == [{"scored": 1}]
    assert run("propose-tasks --warehouse") == [{"created": 1}]
    assert run("take-requests --warehouse --data")[0]["created"] == 1
    assert run("relay-outbox --warehouse --topics")[0]["published"] == 2
    assert run("recover-outbox --warehouse --topics") == [{"marked": 0}]
    run("consume-requests --warehouse --data --batch-rows 10")
    assert run("complete-tasks --warehouse") == [{"completed": 0}]
    assert len(run("read-snapshots --warehouse --start 2025-03-01T13:01+01:00")) == 2
    assert run("archive-snapshots --warehouse") == [{"archived_days": []}]


def test_auxiliary_consumers_write_their_tables(run, data, warehouse):
    polls = [
        make_poll(
            minute,
            [make_status_record("a", at_minute(minute)), make_status_record("b")],
        )
        for minute in (0, 15, 30)
    ]
    data.add(status_polls=polls, outbox=[make_outbox_event(1)]).copy_into(
        warehouse, OUTBOX
    )
    run("publish-changes --warehouse --data --topics")
    run("watch-feeds --warehouse --data")
    for command in ("relay-outbox", "consume-tasks", "track-status", "watch-silences"):
        run(f"{command} --warehouse --topics")
    assert collect_values(warehouse.read(FEED_HEALTH), "polls") == [1, 1, 1]
    assert collect_values(warehouse.read(TASK_EVENTS), "outbox_id") == [1]
    assert collect_values(warehouse.read(CURRENT_STATUS), "observed_at") == [
        at_minute(0),
        at_minute(30),
    ]
    assert collect_values(warehouse.read(SILENCE_ALERTS), "station_id") == ["b"]


def test_refresh_demand_runs_and_results_export_to_parquet(spark, run, data, tmp_path):
    data.add(trip_csv_lines=make_csv_file(1, make_trip("a")))
    for check in run("refresh-demand --warehouse --data --lake"):
        assert check["passed"] is (None if "snapshots" in check["model"] else True)
    output_path = tmp_path / "saved"
    assert (
        run(
            f"run-sql --warehouse --statement 'TABLE station_hourly_demand' --output {output_path}"
        )
        == []
    )
    assert collect_values(spark.read.parquet(str(output_path)), "net_flow") == [-1, 1]


def test_list_queries_describes_every_query(run):
    listed_queries = run("list-queries")
    assert [query["name"] for query in listed_queries] == list(QUERIES)
    assert all(query["purpose"].endswith(".") for query in listed_queries)
