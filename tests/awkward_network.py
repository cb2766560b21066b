"""Generate a synthetic station network that exercises edge cases.

Timestamps fall on coarse intervals, so ties and gaps of exactly 20, 30 or 60 minutes are common.
They span both DST transitions and a UTC midnight. The data is skewed: one hub station accounts for
about a third of every table. Some values and payloads are deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from random import Random

from kickstand import schemas
from tests import builders
from tests.builders import parse_utc, parse_naive

HUB_STATION_ID = "s00"
_STATION_IDS = [f"s{number:02d}" for number in range(24)]
_STATION_NUMBERS = [f"{10 + number}.{number % 4}0" for number in range(20)]
_AUTUMN = parse_utc("2024-11-03 04:00")
_SPRING = parse_utc("2025-03-08 23:00")
_END = parse_utc("2025-03-09 08:10")


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "stations": _generate_stations(rng),
        "station_info_fetches": _generate_station_fetches(rng),
        "station_status_snapshots": _generate_snapshots(rng),
        "status_polls": _generate_polls(rng),
        "topic_messages": _generate_messages(rng),
        "trips": [_generate_trip(rng, f"r{number}") for number in range(900)],
        "trip_csv_lines": _generate_trip_lines(rng),
        "weather_hourly": _generate_weather(rng),
        "rebalance_tasks": [_generate_task(rng, task_id) for task_id in range(80)],
        "task_requests": _generate_requests(rng),
        "outbox": [_generate_event(rng, outbox_id) for outbox_id in range(10, 170)],
        "van_depots": [
            builders.depot(1),
            builders.depot(2, 40.012),
            builders.depot(3, None),
        ],
        "vans": _generate_vans(),
    }


def _add_minutes(start: datetime, minutes: float) -> datetime:
    return start + timedelta(minutes=minutes)


def _generate_station_id(rng: Random) -> str:
    return (
        HUB_STATION_ID
        if rng.random() < 1 / 3
        else rng.choice([*_STATION_IDS, "unlisted"])
    )


def _generate_stations(rng: Random) -> list[dict]:
    rows = []
    change_times = [
        _add_minutes(_AUTUMN, 90),
        _add_minutes(_SPRING, 60),
        _add_minutes(_SPRING, 480),
    ]
    for index, station_id in enumerate(_STATION_IDS):
        starts = [
            parse_utc("2024-01-01"),
            *sorted(rng.sample(change_times, rng.randint(0, 3))),
        ]
        for valid_from, valid_to in zip(
            starts, [*starts[1:], None if index % 11 < 10 else _END]
        ):
            station_number = _STATION_NUMBERS[index % len(_STATION_NUMBERS)]
            overrides = {
                "name": rng.choice(["Pier", "pier", "Café"]),
                "short_name": rng.choice([station_number] * 9 + [None]),
                "lat": rng.choice([40.0, 40.003, 40.006, 40.012] * 4 + [None, 91.0]),
                "lon": rng.choice([-74.0, -74.004, -74.01]),
                "capacity": rng.choice([10, 10, 12, 60, 0, None]),
                "region_id": rng.choice(["north", "north", "south", None]),
                "valid_from": valid_from,
                # Some versions overlap the next one, and some leave a gap.
                "valid_to": valid_to
                and _add_minutes(valid_to, rng.choice([0, 0, 30, -30])),
            }
            rows.append(
                builders.make_station(len(rows) * 37 % 101, station_id, **overrides)
            )
    # The hub has a second open version, which is the current one because its id is higher.
    return [
        *rows,
        builders.make_station(
            500, HUB_STATION_ID, short_name=_STATION_NUMBERS[0], lat=40.003, lon=-74.0
        ),
    ]


def _generate_station_fetches(rng: Random) -> list[dict]:
    def make_record(station_id: str) -> dict:
        return {
            "station_id": station_id,
            "name": "Pier",
            "capacity": rng.choice([10, 10.0, 12, "", None]),
        }

    invalid_records = [
        {"station_id": "x"},
        {"name": "x"},
        make_record(HUB_STATION_ID),
        {**make_record("x"), "lat": "40"},
    ]
    fetches = []
    for fetch_id in range(60):
        records = [
            make_record(HUB_STATION_ID),
            *map(make_record, rng.sample([*_STATION_IDS[8:12], "new"], 3)),
        ]
        body = rng.choice(
            [records] * 12
            + [[*records, rng.choice(invalid_records)]] * 3
            + [[], None, '{"data": {"sta']
        )
        fetched_at = _add_minutes(_SPRING, 60 * rng.randrange(20))
        fetches.append(
            builders.make_station_fetch(fetch_id, body, fetched_at=fetched_at)
        )
    return fetches


def _generate_status(rng: Random) -> dict:
    return {
        "bikes": rng.choice([-1, 0, 0, 1, 2, 4, 6, 10, 12]),
        "docks": rng.choice([0, 0, 2, 6, 8, 10]),
        **{flag: rng.random() < 0.92 for flag in schemas.FLAG_COLUMNS},
    }


def _generate_snapshots(rng: Random) -> list[dict]:
    keys = [
        ("s01", parse_utc("1969-12-31 23:50")),
        ("s01", parse_utc("1970-01-01")),
        ("s02", _add_minutes(_END, 75)),
    ]
    for station_id in [*_STATION_IDS[:-1], "unlisted"]:
        step, sample_rate = (1, 0.9) if station_id == HUB_STATION_ID else (5, 0.45)
        timestamps = [_add_minutes(_AUTUMN, n) for n in range(0, 240, step)]
        timestamps += [_add_minutes(_SPRING, n) for n in range(0, 551, step)]
        keys += [(station_id, ts) for ts in timestamps if rng.random() < sample_rate]
    rows = []
    for station_id, observed_at in keys:
        ingested_at = min(
            observed_at
            + timedelta(seconds=rng.choice([-2, 0, 300, rng.random() * 400])),
            _END,
        )
        rows.append(
            builders.make_snapshot(
                station_id,
                observed_at,
                ingested_at=ingested_at,
                **_generate_status(rng),
            )
        )
    return rows


def _generate_polls(rng: Random) -> list[dict]:
    def make_record(station_id: str) -> dict:
        overrides = rng.choice(
            [{}] * 9 + [{"last_reported": None}, {"num_docks_available": "5"}]
        )
        reported_at = _add_minutes(_END, rng.choice([0, 0, 0, 1, -1]))
        return builders.make_status_record(
            station_id, reported_at, rng.choice([5, 5, 5.0, 6]), **overrides
        )

    polls = []
    for feed_id in (1, 2):
        records = []
        for poll_index in range(50):
            if not records or rng.random() < 0.55:
                records = list(
                    map(make_record, rng.choices(_STATION_IDS[:4], k=rng.randrange(7)))
                )
            body = rng.choice(
                [records] * 16
                + [None, "{}", '{"data":', [{"station_id": 7}], [None], ["s00"]]
            )
            overrides = {
                "feed_id": feed_id,
                "polled_at": _add_minutes(_SPRING, poll_index // 2 * 5),
                "http_status": rng.choice([200] * 14 + [299, 300, None]),
            }
            polls.append(builders.make_poll(len(polls), body, **overrides))
    return polls


def _generate_messages(rng: Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        return _add_minutes(
            rng.choice([_SPRING] * 9 + [_AUTUMN]), 5 * rng.randrange(26)
        )

    messages = []
    for offset in range(0, 1400, 2):
        station_id = _generate_station_id(rng)
        if rng.random() < 0.15:
            key = rng.randrange(60)
            payload = {
                "station_id": station_id,
                "action": rng.choice([*schemas.TASK_ACTIONS, "swap"]),
                "bike_count": rng.choice([2, 6, 10, "2"]),
            }
            created_at = rng.choice([generate_timestamp().isoformat()] * 9 + [None])
            value = {"outbox_id": key, "payload": payload, "created_at": created_at}
            if key % 7:
                value |= {"event_type": schemas.TASK_CREATED, "aggregate_id": key % 40}
            metadata = {"topic": schemas.TASK_TOPIC, "msg_key": str(key)}
        else:
            value = builders.make_status_record(
                station_id, generate_timestamp(), **_generate_status(rng)
            )
            value.update(
                rng.choice(
                    [{}] * 9 + [{"is_renting": "false"}, {"num_bikes_disabled": None}]
                )
            )
            metadata = {"msg_key": rng.choice([station_id] * 9 + [None])}
        raw_value = rng.choice(
            [json.dumps(value)] * 20 + [None, "", json.dumps(value)[:30]]
        )
        messages += [builders.make_message(offset, raw_value, **metadata)] * rng.choice(
            [1, 1, 1, 2]
        )
    return messages


def _generate_trip(rng: Random, ride_id: str) -> dict:
    def generate_station_number() -> str | None:
        return rng.choice(
            [_STATION_NUMBERS[0]] * 12
            + [*_STATION_NUMBERS, "11.1", "14", "depot", None]
        )

    start = rng.choice(
        [
            parse_naive("2024-11-02 23:00"),
            parse_naive("2025-03-08 18:00"),
            parse_naive("2025-03-09"),
        ]
    )
    return builders.make_trip(
        ride_id,
        _add_minutes(start, 5 * rng.randrange(60)).isoformat(),
        minutes=rng.choice([0, 1.5 / 60, 5, 5, 10, 60, 3000, -5]),
        start_station_id=generate_station_number(),
        end_station_id=generate_station_number(),
        start_station_name=rng.choice(["Pier", "pier", None]),
        rideable_type=rng.choice([*schemas.BIKE_TYPES * 5, "Classic_bike"]),
    )


def _generate_trip_lines(rng: Random) -> list[dict]:
    def generate_line() -> dict | str:
        ride = rng.choice(
            [
                _generate_trip(rng, f"r{rng.randrange(880, 920)}"),
                builders.make_trip("same"),
            ]
        )
        ride_with_null = {**ride, rng.choice(list(ride)): None}
        return rng.choice(
            [ride] * 4 + [ride_with_null] * 3 + ["", builders.CSV_HEADER, "short,line"]
        )

    return [
        *builders.make_csv_file(1, *(generate_line() for _ in range(80))),
        *builders.make_csv_file(
            3, *(generate_line() for _ in range(80)), header="ride_id,started_at"
        ),
        *builders.make_csv_file(3, name="empty.csv"),
        *builders.make_csv_file(3, generate_line(), name="rides.CSV"),
    ]


def _generate_weather(rng: Random) -> list[dict]:
    starts = (parse_utc("2024-11-02"), parse_utc("2025-03-08"))
    timestamps = [
        _add_minutes(start, 30 * step) for start in starts for step in range(110)
    ]
    return [
        builders.weather(
            ts,
            rng.choice([-5.0, -0.1, 0.0, 7.5, None]),
            rng.choice([0.0, 0.0, 1.5, None]),
        )
        for ts in timestamps
        if rng.random() < 0.6
    ]


def _generate_task(rng: Random, task_id: int) -> dict:
    return builders.task(
        task_id,
        station_id=_generate_station_id(rng),
        action=rng.choice([*schemas.TASK_ACTIONS * 6, "Pickup"]),
        bike_count=rng.choice([3, 8, 15, 25] * 3 + [0, 90]),
        status=rng.choice(
            [*schemas.TASK_STATUSES, "completed", "pending", "Completed"]
        ),
        created_at=_add_minutes(_SPRING, 5 * rng.randrange(110)),
    )


def _generate_requests(rng: Random) -> list[dict]:
    requests = []
    for request_id in range(90):
        request = builders.make_task_request(
            request_id,
            rng.choice(
                ["hot"] * 4 + ["Hot", "task-1", None, f"key-{rng.randrange(9)}"]
            ),
            received_at=_add_minutes(_END, rng.randrange(4)),
            action=rng.choice([*schemas.TASK_ACTIONS * 4, "swap", None]),
            bike_count=rng.choice([2, 2, 2, 3, 3, 0, None]),
        )
        requests += [request] * rng.choice([1, 1, 2])
    return requests


def _generate_event(rng: Random, outbox_id: int) -> dict:
    created_at = _add_minutes(_SPRING, rng.randrange(20))
    return builders.make_outbox_event(
        outbox_id,
        event_type=rng.choice([schemas.TASK_CREATED] * 4 + ["Rebalance_task.created"]),
        payload=rng.choice(
            ['{"note": "Café", "crew": {"size": null}}', "[1, 2]", '{"cut']
        ),
        created_at=created_at,
        published_at=rng.choice(
            [None] * 3 + [_add_minutes(created_at, rng.random() - 0.2)]
        ),
    )


def _generate_vans() -> list[dict]:
    shift = {"shift_start": _END, "shift_end": _add_minutes(_END, 45)}
    van_specs = [(1, 8), (1, 25), (2, 20), (2, 0), (3, 9), (4, 9)]
    return [
        builders.van(van_id, depot_id, capacity=capacity, **shift)
        for van_id, (depot_id, capacity) in enumerate(van_specs)
    ]
