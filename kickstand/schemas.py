"""Schemas and allowed values for the warehouse tables and their raw inputs."""

STATUS_TOPIC = "station.status"
TASK_TOPIC = "rebalance.tasks"
TASK_CREATED = "rebalance_task.created"

# Allowed values for the enum columns.
BIKE_TYPES = ("classic_bike", "electric_bike")
RIDER_TYPES = ("member", "casual")
TASK_ACTIONS = ("pickup", "dropoff")
TASK_STATUSES = ("pending", "in_progress", "completed", "cancelled")
OPEN_TASK_STATUSES = ("pending", "in_progress")

TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "start_station_name",
    "end_station_id",
    "end_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
STATION_ATTRIBUTES = ("name", "short_name", "lat", "lon", "capacity", "region_id")
COUNT_COLUMNS = (
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "num_ebikes_available",
)
FLAG_COLUMNS = ("is_installed", "is_renting", "is_returning")
REPORT_COLUMNS = (
    "station_id",
    "last_reported",
    "observed_at",
    *COUNT_COLUMNS,
    *FLAG_COLUMNS,
)

TRIP_SCHEMA = """
    ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz,
    start_station_id string, start_station_name string,
    end_station_id string, end_station_name string,
    start_lat double, start_lng double, end_lat double, end_lng double, member_casual string"""

REPORT_SCHEMA = """
    station_id string, last_reported bigint, observed_at timestamp,
    num_bikes_available int, num_bikes_disabled int,
    num_docks_available int, num_docks_disabled int, num_ebikes_available int,
    is_installed boolean, is_renting boolean, is_returning boolean"""

TABLE_SCHEMAS = {
    "trips": f"{TRIP_SCHEMA}, loaded_at timestamp",
    "station_status_snapshots": f"{REPORT_SCHEMA}, ingested_at timestamp",
    "stations": """
        id bigint, station_id string, name string, short_name string, lat double, lon double,
        capacity int, region_id string, valid_from timestamp, valid_to timestamp""",
    "weather_hourly": """
        observed_at timestamp, temperature_c double, precipitation_mm double,
        loaded_at timestamp""",
    "rebalance_tasks": """
        id bigint, idempotency_key string, station_id string, action string, bike_count int,
        status string, created_at timestamp""",
    "outbox": """
        id bigint, aggregate_type string, aggregate_id bigint, event_type string, payload string,
        created_at timestamp, published_at timestamp""",
    "trip_csv_lines": """
        file_name string, line_no bigint, file_year int, file_month int, line_text string""",
    "station_info_fetches": "fetch_id bigint, feed_id bigint, fetched_at timestamp, body string",
    "status_polls": """
        poll_id bigint, feed_id bigint, polled_at timestamp, http_status int, body string""",
    "topic_messages": """
        log_offset bigint, topic string, logged_at timestamp, msg_key string, msg_value string""",
    "weather_fetches": """
        fetch_id bigint, fetch_year int, fetch_month int, fetched_at timestamp, body string""",
    "task_requests": """
        request_id bigint, received_at timestamp, idempotency_key string, station_id string,
        action string, bike_count int""",
    "van_depots": "depot_id bigint, name string, lat double, lon double",
    "vans": """
        van_id bigint, depot_id bigint, capacity int, shift_start timestamp, shift_end timestamp""",
}
