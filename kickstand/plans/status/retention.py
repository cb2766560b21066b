"""Move expired daily snapshot partitions from the live table to the archive."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from kickstand.functions.clock import DAY, day_number
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.warehouse import SNAPSHOT_ARCHIVE, SNAPSHOTS, Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 30


def archive_old_days(
    warehouse: Warehouse, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Archive and return the days that ended at least `retention_days` before the latest ingest.

    Each partition directory is moved with a single rename. Late-arriving rows for an archived day
    are removed from the live table only after they are in the archive, and a rerun does not
    duplicate them.
    """
    live = warehouse.table(SNAPSHOTS)
    archive = warehouse.table(SNAPSHOT_ARCHIVE)
    cutoff_day = live.greatest("ingested_at") // DAY - retention_days
    expired_days = [
        day
        for day in live.partitions()
        if day_number(day) < cutoff_day
        and live.folder.names(live.partition_folder(day))
    ]
    already_archived = set(archive.partitions()).intersection(expired_days)
    for day in sorted(set(expired_days) - already_archived):
        live.folder.move(live.partition_folder(day), archive.partition_folder(day))
    if already_archived:
        late_rows = live.read(already_archived)
        archive.insert_absent(late_rows)
        live.publish(None, replacing=late_rows)
    log.info("archived %d days", len(expired_days))
    return expired_days


def summarize_days_by_tier(warehouse: Warehouse) -> DataFrame:
    """Return row counts, station counts and the observed time range per day and storage tier."""
    return (
        StoredSnapshots(warehouse)
        .by_tier()
        .groupBy("obs_date", "tier")
        .agg(
            count("*").alias("row_count"),
            count_distinct("station_id").alias("station_count"),
            F.min("observed_at").alias("first_observed_at"),
            F.max("observed_at").alias("last_observed_at"),
        )
    )
