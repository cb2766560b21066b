"""SQL views over the warehouse for ad hoc queries."""

from kickstand.plans.demand.mart import DEMAND_LAYOUT, hourly_flow
from kickstand.plans.demand.staging import register_views, build_staging_models
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.warehouse import (
    SNAPSHOTS,
    SOURCE_TABLE_SPECS,
    TRIPS,
    WEATHER,
    Warehouse,
)

# Union of the live and archived snapshots, with `obs_date` and `tier` columns.
HISTORY_VIEW = "station_status_history"


def register_warehouse_views(warehouse: Warehouse) -> None:
    """Register the current state of the source tables, models and mart as views for `spark.sql`.

    Tables keep their partition columns, so that queries can use partition pruning.
    """
    tables = {
        spec.name: warehouse.table(spec).scan()
        for spec in (*SOURCE_TABLE_SPECS, DEMAND_LAYOUT)
    }
    tables[HISTORY_VIEW] = StoredSnapshots(warehouse).by_tier()
    staging_models = build_staging_models(
        tables[TRIPS.name],
        tables[SNAPSHOTS.name].drop("obs_date"),
        tables[WEATHER.name],
    )
    register_views(
        {
            **tables,
            **staging_models,
            "hourly_flow": hourly_flow(staging_models["stg_trips"]),
        }
    )
