"""Incremental refresh of the stored demand mart without reaggregating all trips."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array_contains,
    col,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
)

from kickstand.functions.clock import day_number, month_start
from kickstand.operators.ranking import first_per_key
from kickstand.plans.demand.mart import (
    DEMAND_LAYOUT,
    GRAIN,
    VALUES,
    build_demand_mart,
    get_source_revisions,
)
from kickstand.scratch import materialize_as_parquet
from kickstand.storage.table import Table
from kickstand.storage.warehouse import ALL_MONTHS, TRIPS, WEATHER, Warehouse


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Apply the data loaded since the mart was last written and return the applied changes.

    Every load records the months in which it added, changed or replaced rows. Only those months
    are recomputed and compared with the mart.
    """
    mart = warehouse.table(DEMAND_LAYOUT)
    revisions = get_source_revisions(warehouse)
    revised_months = _find_revised_months(mart.notes().get("revisions"), revisions)
    trips = warehouse.read(TRIPS)
    weather = warehouse.read(WEATHER)
    if revised_months is None:
        recomputed = build_demand_mart(trips, weather)
    else:
        affected_trips = trips.filter(
            _in_months("started_at", revised_months)
            | _in_months("ended_at", revised_months)
        )
        # Spark pushes this predicate down to the trips, where each `hour` reference recomputes it.
        in_revised_month = array_contains(
            lit(revised_months).cast("array<date>"), month_start("hour")
        )
        recomputed = build_demand_mart(affected_trips, weather).filter(in_revised_month)
    changes = materialize_as_parquet(
        mart_changes(mart.read(revised_months), recomputed)
    )
    apply_changes(mart, changes, revisions=revisions)
    return changes


def mart_changes(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """Return the mart rows that differ, with their new values and a `change_type`."""
    old = stored.select(*GRAIN, struct(*VALUES).alias("old"))
    new = recounted.select(*GRAIN, struct(*VALUES).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed = old.join(new, GRAIN, "full").filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*GRAIN, "new.*", change_type.alias("change_type"))


def apply_changes(mart: Table, changes: DataFrame, **notes: Any) -> None:
    """Merge changes into the mart. This is idempotent because the changes hold final values."""
    stored = mart.read(mart.partitions_of(changes))
    # The shuffle for the file layout also co-locates each change with its stored row.
    versions = mart.distribute(stored.unionByName(changes, allowMissingColumns=True))
    merge_keys = [mart.layout.partitioning.name, *GRAIN]
    latest = first_per_key(versions, merge_keys, [desc_nulls_last("change_type")])
    merged = latest.filter(~col("change_type").eqNullSafe("delete"))
    mart.publish(mart.stage_distributed(merged), stored, **notes)


def _find_revised_months(
    previous: Mapping | None, current: Mapping
) -> list[str] | None:
    """Return the start dates of months revised in any source, or None if all may have changed."""
    if previous is None:
        return None
    months = {
        month
        for source in current
        for month, _ in current[source].items() - previous[source].items()
    }
    return None if ALL_MONTHS in months else sorted(months)


def _in_months(local_time_col: str, months: Sequence[str]) -> Column:
    """Build a cheap predicate on the raw column, with one range per run of consecutive months."""
    runs: list[list[str]] = []
    for month in sorted(months, key=day_number):
        if runs and day_number(month) - day_number(runs[-1][-1]) <= 31:
            runs[-1].append(month)
        else:
            runs.append([month])
    range_filters = [
        (col(local_time_col) >= lit(run[0]).cast("timestamp_ntz"))
        & (col(local_time_col) < add_months(lit(run[-1]), 1).cast("timestamp_ntz"))
        for run in runs
    ]
    return reduce(or_, range_filters, lit(False))
