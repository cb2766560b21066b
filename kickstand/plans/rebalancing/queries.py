"""Forecasts and crew plans over a data directory, as of its latest ingested snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kickstand.plans.rebalancing import donors, proposals, replay, risk, tours, vans
from kickstand.sources.tables import Tables
from kickstand.storage.warehouse import OUTBOX, TASKS


def minutes_to_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 stations that will run out of bikes soonest at their current drain rate.

    The rate is bikes removed per minute over the last 30 minutes; returns do not offset it.
    """
    return risk.rank_by_depletion_time(
        _load_outlook(Tables(spark, data_dir)), "bikes", "minutes_to_empty"
    )


def minutes_to_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 stations that will run out of free docks soonest at their current drain rate.

    The rate is docks filled per minute over the last 30 minutes; rentals do not offset it.
    """
    return risk.rank_by_depletion_time(
        _load_outlook(Tables(spark, data_dir)), "docks", "minutes_to_full"
    )


def station_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations that will run out of bikes or docks within an hour, most urgent first.

    This is the crews' work list, so it includes only current stations that are in service.
    """
    data = Tables(spark, data_dir)
    return risk.rank_at_risk_stations(
        risk.assess_station_risk(_load_outlook(data), data.stations)
    )


def rebalance_task_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tasks and their outbox events for at-risk stations, and return the new tasks.

    Each task would leave its station half full. Stations that already have an open task for the
    same action are skipped.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse(TASKS, OUTBOX)
    last_id = warehouse.table(TASKS).greatest("id")
    proposals.propose_tasks(warehouse, data.history, data.stations)
    new_tasks_df = warehouse.read(TASKS).filter(col("id") > last_id)
    return new_tasks_df.select(
        "station_id", "action", "bike_count", "status", "created_at", "idempotency_key"
    )


def nearby_donor_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest stations with spare bikes for each station about to run empty.

    Donors must be within one kilometre. A donor may be listed for multiple stations;
    `bike_transfer_plan` allocates its bikes among them.
    """
    return donors.find_nearest_donors(
        *_load_receivers_and_donors(Tables(spark, data_dir))
    )


def bike_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate spare bikes to stations about to run empty, nearest pairs first.

    No donor gives more than its surplus, and no receiver is filled beyond half full.
    """
    return donors.plan_transfers(*_load_receivers_and_donors(Tables(spark, data_dir)))


def crew_visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a nearest-neighbour tour of each region's at-risk stations, starting at the most urgent."""
    data = Tables(spark, data_dir)
    return tours.plan_crew_tours(
        risk.assess_station_risk(_load_outlook(data), data.stations)
    )


def van_route_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan van routes to complete the open tasks before their stations run out of bikes or docks.

    Returns one row per van stop, with its arrival minute and resulting load, plus one row per task
    with bikes that no van can move, with the reason in `outcome`.
    """
    data = Tables(spark, data_dir)
    now = data.history.latest_ingest()
    tasks_df = vans.get_open_tasks(
        data.tasks, data.stations, risk.compute_station_outlook(data.history, now)
    )
    return vans.plan_routes(tasks_df, vans.get_usable_vans(data.vans, data.depots, now))


def no_rebalancing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departures and arrivals each station would have refused without rebalancing.

    All rides are replayed against station capacities, with each station starting half full. The
    refusal counts measure the benefit of rebalancing.
    """
    data = Tables(spark, data_dir)
    return replay.replay_without_rebalancing(data.trips, data.stations)


def _load_outlook(data: Tables) -> DataFrame:
    history = data.history
    return risk.compute_station_outlook(history, history.latest_ingest())


def _load_receivers_and_donors(data: Tables) -> tuple[DataFrame, DataFrame]:
    now = data.history.latest_ingest()
    risk_df = risk.assess_station_risk(
        risk.compute_station_outlook(data.history, now), data.stations
    )
    return donors.find_receivers_and_donors(risk_df, now)
