"""CLI jobs and lookups, one function per subcommand.

A function's parameters become its options and its docstring becomes its help text. Return values
are printed as JSON lines. Every job is idempotent, so a scheduler can safely retry it.
"""

import inspect
from collections.abc import Iterable, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from kickstand.catalog import QUERIES
from kickstand.functions.clock import datetime_to_micros
from kickstand.months import Month
from kickstand.operators.paging import DEFAULT_PAGE_SIZE
from kickstand.parallel import run_concurrently
from kickstand.plans.batch.flow import BatchFlow, check_models
from kickstand.plans.demand import incremental, mart
from kickstand.plans.demand.sql_views import register_warehouse_views
from kickstand.plans.learning import dockout_model
from kickstand.plans.learning.features import FEATURES_LAYOUT, build_features
from kickstand.plans.quality.imports import import_checked
from kickstand.plans.rebalancing import proposals
from kickstand.plans.stations import pages, refresh
from kickstand.plans.status import retention
from kickstand.plans.status.timeline import MAX_REPORT_GAP
from kickstand.plans.tasks import completion, intake, relay
from kickstand.schemas import STATUS_TOPIC, TASK_TOPIC
from kickstand.sources.tables import Tables
from kickstand.sources.trip_files import ArchiveLines, LandedFiles
from kickstand.storage.lake import TripLake
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.topics import open_topic
from kickstand.storage.warehouse import (
    OPEN,
    SOURCE_TABLE_SPECS,
    STATIONS,
    TRIPS,
    WEATHER,
    Warehouse,
)
from kickstand.streaming import (
    change_feed,
    feed_health,
    silence_alerts,
    task_events,
    views,
)
from kickstand.streaming.current_status import maintain_current_status
from kickstand.streaming.runner import Pace
from kickstand.streaming.status_consumer import ingest_status
from kickstand.streaming.task_requests import consume_task_requests

# Factories for the live views that the status consumer can maintain. Each takes the warehouse.
LIVE_VIEWS = {
    "rollup": lambda _: views.hourly_rollup(),
    "rate": lambda _: views.build_ingest_rate_view(),
    "alerts": lambda _: views.dockout_alerts(),
    "sessions": lambda _: views.build_reporting_sessions_view(),
    "regions": lambda warehouse: views.build_region_dockouts_view(
        warehouse.table(STATIONS)
    ),
    "confirmations": lambda _: task_events.build_task_confirmations_view(),
    "completions": task_events.task_completions,
}


class ModelTestsFailed(Exception):
    """Raised when not all model tests pass. The test report has already been stored."""


def import_tables(
    warehouse: Warehouse, data: Tables, label: str = "exports"
) -> list[dict]:
    """Import exports into the six warehouse tables, quarantining rows that violate a constraint."""
    import_jobs = [
        partial(import_checked, warehouse, spec, data.read(spec.name), label)
        for spec in SOURCE_TABLE_SPECS
    ]
    reports = zip(SOURCE_TABLE_SPECS, run_concurrently(warehouse.spark, *import_jobs))
    return [{"table": spec.name, **report._asdict()} for spec, report in reports]


def ingest_month(
    warehouse: Warehouse,
    data: Tables,
    lake: TripLake,
    year: int,
    month: int,
    trip_files: LandedFiles | None = None,
    step: str | None = None,
) -> dict:
    """Clean one month's trips into the lake, load them, and backfill the month's weather."""
    flow = _build_batch_flow(warehouse, data, lake, trip_files)
    target_month = Month(year, month)
    target_month.check()
    if step == "clean":
        return {"cleaned": flow.clean_trips(target_month)}
    if step == "load":
        return flow.load_trips(target_month)._asdict()
    if step == "weather":
        return {"weather_rows": flow.load_weather([target_month])[0]}
    return flow.ingest_months([target_month])[0]._asdict()


def refresh_demand(
    warehouse: Warehouse,
    data: Tables,
    lake: TripLake,
    trip_files: LandedFiles | None = None,
) -> DataFrame:
    """Load all archives and weather, rebuild the demand mart, and print the model test results."""
    return _build_batch_flow(warehouse, data, lake, trip_files).refresh_demand()


def build_mart(warehouse: Warehouse) -> dict:
    """Rebuild the demand mart from the stored trips and weather."""
    return {"rows": mart.rebuild_mart(warehouse)}


def update_mart(warehouse: Warehouse) -> dict:
    """Incrementally update the demand mart with data loaded since its last write."""
    return {"changes": incremental.refresh_mart(warehouse).count()}


def verify_models(warehouse: Warehouse) -> DataFrame:
    """Test the staging models and the mart, store the report, and fail unless all tests pass."""
    report_df = check_models(warehouse)
    failed_count, skipped_count = report_df.agg(
        count_if(~col("passed")), count_if(isnull("passed"))
    ).first()
    if failed_count or skipped_count:
        raise ModelTestsFailed(
            f"{failed_count} model tests failed, and {skipped_count} found no table to test"
        )
    return report_df


def refresh_stations(warehouse: Warehouse, data: Tables) -> dict:
    """Merge the fetched station lists into the versioned station dimension."""
    return refresh.refresh_stations(warehouse, data.station_fetches)._asdict()


def archive_snapshots(
    warehouse: Warehouse, keep_days: int = retention.RETENTION_DAYS
) -> dict:
    """Move snapshots older than the retention period from the live table to the archive."""
    return {"archived_days": retention.archive_old_days(warehouse, keep_days)}


def publish_changes(
    warehouse: Warehouse, data: Tables, topics: str, pace: Pace
) -> None:
    """Read status polls and publish one message per changed station."""
    sink = open_topic(warehouse.spark, topics, STATUS_TOPIC)
    polls_df = data.stream("status_polls")
    change_feed.publish_changes(warehouse, polls_df, sink, pace).awaitTermination()


def watch_feeds(warehouse: Warehouse, data: Tables, pace: Pace) -> None:
    """Maintain counts of successful and failed polls per feed and five-minute window."""
    feed_health.monitor_feed_health(
        warehouse, data.stream("status_polls"), pace
    ).awaitTermination()


def consume_status(
    warehouse: Warehouse, topics: str, pace: Pace, view: Sequence[str] = ()
) -> None:
    """Consume status messages into the snapshot table and the selected live views."""
    status_messages_df = open_topic(warehouse.spark, topics, STATUS_TOPIC).stream()
    messages_df = status_messages_df.union(
        open_topic(warehouse.spark, topics, TASK_TOPIC).stream()
    )
    selected_views = [
        factory(warehouse) for name, factory in LIVE_VIEWS.items() if name in view
    ]
    views_by_table = {live_view.layout.name: live_view for live_view in selected_views}
    ingest_status(
        warehouse, messages_df, list(views_by_table.values()), pace
    ).awaitTermination()


def track_status(warehouse: Warehouse, topics: str, pace: Pace) -> None:
    """Maintain a table with the latest status of each station."""
    messages_df = open_topic(warehouse.spark, topics, STATUS_TOPIC).stream()
    snapshots_df = StoredSnapshots(warehouse).between()
    maintain_current_status(
        warehouse, messages_df, snapshots_df, pace
    ).awaitTermination()


def watch_silences(warehouse: Warehouse, topics: str, pace: Pace) -> None:
    """Raise an alert for each station that has not reported for 20 minutes."""
    messages_df = open_topic(warehouse.spark, topics, STATUS_TOPIC).stream()
    silence_alerts.monitor_silences(warehouse, messages_df, pace).awaitTermination()


def consume_tasks(warehouse: Warehouse, topics: str, pace: Pace) -> None:
    """Deduplicate and store events from the task topic."""
    messages_df = open_topic(warehouse.spark, topics, TASK_TOPIC).stream()
    task_events.consume_task_events(warehouse, messages_df, pace).awaitTermination()


def take_requests(warehouse: Warehouse, data: Tables) -> dict:
    """Create a task and its outbox event for every new idempotency key among the requests."""
    return intake.ingest_requests(warehouse, data.task_requests)._asdict()


def consume_requests(warehouse: Warehouse, data: Tables, pace: Pace) -> None:
    """Ingest task requests as their files arrive, reading each file once."""
    consume_task_requests(
        warehouse, data.stream("task_requests"), pace
    ).awaitTermination()


def propose_tasks(warehouse: Warehouse) -> dict:
    """Create tasks for the stations that will run out of bikes or docks within the hour."""
    history = StoredSnapshots(warehouse)
    stations_df = _read_current_stations(warehouse)
    return {"created": proposals.propose_tasks(warehouse, history, stations_df)}


def complete_tasks(warehouse: Warehouse) -> dict:
    """Complete the open tasks confirmed so far by the 'confirmations' view."""
    confirmations_df = warehouse.read(task_events.CONFIRMATIONS)
    return {"completed": completion.complete_tasks(warehouse, confirmations_df)}


def train_model(warehouse: Warehouse, model: str) -> dict:
    """Store the dock-out features, train with the last week held out, and print holdout metrics."""
    history = StoredSnapshots(warehouse)
    source_dfs = map(warehouse.read, (STATIONS, TRIPS, WEATHER))
    warehouse.table(FEATURES_LAYOUT).overwrite(
        build_features(history.between(), *source_dfs)
    )
    features_df = warehouse.read(FEATURES_LAYOUT)
    now = history.latest_ingest()
    return dockout_model.evaluate_predictions(
        dockout_model.train_and_evaluate(features_df, now, model)
    )._asdict()


def score_stations(warehouse: Warehouse, model: str) -> dict:
    """Rank the live stations with a saved dock-out model and store the scores."""
    history = StoredSnapshots(warehouse)
    stations_df = _read_current_stations(warehouse)
    trips_df = warehouse.read(TRIPS)
    weather_df = warehouse.read(WEATHER)
    now = history.latest_ingest()
    features_df = dockout_model.build_live_features(
        history, stations_df, trips_df, weather_df, now
    )
    loaded_model = dockout_model.DockoutModel.load(model)
    recent_df = history.between(now - MAX_REPORT_GAP)
    scores_df = dockout_model.score_live_stations(
        loaded_model, features_df, recent_df, stations_df, now
    )
    return {
        "scored": warehouse.table(dockout_model.RISK_SCORES_LAYOUT).overwrite(scores_df)
    }


def relay_outbox(
    warehouse: Warehouse,
    topics: str,
    pace: Pace,
    timeout: float = relay.Backoff().timeout,
) -> Iterable[dict]:
    """Publish pending outbox events, oldest first, retrying until all are acknowledged."""
    sink = open_topic(warehouse.spark, topics, TASK_TOPIC)
    backoff = relay.Backoff(timeout=timeout)
    if not pace.every:
        return [relay.relay(warehouse, sink, pace.batch_rows, backoff)._asdict()]
    interval_seconds = pd.Timedelta(pace.every).total_seconds()
    reports = relay.relay_continuously(
        warehouse, sink, interval_seconds, pace.batch_rows, backoff
    )
    return (report._asdict() for report in reports)


def recover_outbox(warehouse: Warehouse, topics: str) -> dict:
    """After a relay interruption, mark pending events already in the topic as published."""
    published_df = open_topic(warehouse.spark, topics, TASK_TOPIC).read()
    return {"marked": relay.recover_published_status(warehouse, published_df)}


def list_stations(
    warehouse: Warehouse, cursor: str | None = None, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Print one page of the current stations."""
    return pages.get_station_page(
        _read_current_stations(warehouse), cursor, size
    ).orderBy("position")


def status_history(
    warehouse: Warehouse,
    station: str,
    cursor: str | None = None,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Print one page of a station's snapshots, newest first."""
    history = StoredSnapshots(warehouse)
    stations_df = _read_current_stations(warehouse)
    return pages.get_history_page(history, stations_df, station, cursor, size).orderBy(
        "position"
    )


def demand_history(warehouse: Warehouse, station: str) -> DataFrame:
    """Print a station's hourly demand from the stored demand mart."""
    return mart.get_demand_history(warehouse.read(mart.DEMAND_LAYOUT), station).orderBy(
        "position"
    )


def read_snapshots(
    warehouse: Warehouse,
    start: str | None = None,
    end: str | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Print or save the snapshots in a time range, from the live table and the archive."""
    bounds = [
        bound and datetime_to_micros(pd.to_datetime(bound, utc=True))
        for bound in (start, end)
    ]
    return _write_or_return(StoredSnapshots(warehouse).by_tier(*bounds), output)


def list_queries() -> list[dict]:
    """Print the name and purpose of every query."""
    return [
        {"name": name, "purpose": inspect.getdoc(query).splitlines()[0]}
        for name, query in QUERIES.items()
    ]


def run_query(name: str, data: Tables, output: str | None = None) -> DataFrame | None:
    """Run a query over a data directory without modifying it, and print or save the result."""
    return _write_or_return(QUERIES[name](data.spark, data.data_dir), output)


def run_sql(
    warehouse: Warehouse, statement: str, output: str | None = None
) -> DataFrame | None:
    """Run Spark SQL over the warehouse tables, the models and the mart."""
    register_warehouse_views(warehouse)
    return _write_or_return(warehouse.spark.sql(statement), output)


def _write_or_return(df: DataFrame, output: str | None) -> DataFrame | None:
    if output is None:
        return df
    df.write.parquet(output)
    return None


def _read_current_stations(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(STATIONS).read([OPEN])


def _build_batch_flow(
    warehouse: Warehouse, data: Tables, lake: TripLake, trip_files: LandedFiles | None
) -> BatchFlow:
    archives = trip_files or ArchiveLines(data.trip_lines)
    return BatchFlow(archives, data.weather_fetches, lake, warehouse)


COMMANDS = (
    import_tables,
    ingest_month,
    refresh_demand,
    build_mart,
    update_mart,
    verify_models,
    refresh_stations,
    archive_snapshots,
    publish_changes,
    watch_feeds,
    consume_status,
    track_status,
    watch_silences,
    consume_tasks,
    take_requests,
    consume_requests,
    propose_tasks,
    complete_tasks,
    train_model,
    score_stations,
    relay_outbox,
    recover_outbox,
    list_stations,
    status_history,
    demand_history,
    read_snapshots,
    list_queries,
    run_query,
    run_sql,
)
