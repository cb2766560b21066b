"""Ingest the status topic into the snapshot table and the incremental views derived from it."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kickstand.operators.merge import find_new_rows
from kickstand.operators.ranking import first_per_key
from kickstand.parallel import run_concurrently
from kickstand.schemas import REPORT_COLUMNS, STATUS_TOPIC
from kickstand.scratch import cached, new_scratch_path
from kickstand.sources.messages import decode_status
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.table import TableSpec, Table
from kickstand.storage.warehouse import SNAPSHOTS, Warehouse
from kickstand.streaming.quarantine import quarantine_invalid_messages
from kickstand.streaming.runner import Pace, consume_in_batches

log = logging.getLogger(__name__)


class StatusBatch(NamedTuple):
    """The micro-batch data passed to a view.

    `known` holds the existing snapshots and `fresh` the new reports. `messages` holds the raw rows
    from all topics, and `deliveries` the decoded status messages, including duplicates.
    """

    id: str
    known: StoredSnapshots
    fresh: DataFrame
    messages: DataFrame | None = None
    deliveries: DataFrame | None = None


class ViewUpdate(NamedTuple):
    """A copy-on-write update: `rows` replaces the view's files that `replaced` was read from."""

    rows: DataFrame
    replaced: DataFrame


class IncrementalView(NamedTuple):
    """A table derived from the snapshots, with the function that updates it for each batch.

    A view that depends only on reports can be backfilled from the existing snapshots.
    """

    layout: TableSpec
    revise: Callable[[Table, StatusBatch], ViewUpdate]
    starts_from_stored: bool = True


def ingest_status(
    warehouse: Warehouse,
    messages_df: DataFrame,
    views: Sequence[IncrementalView] = (),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Insert deduplicated reports into the snapshot table, keeping the first message per key.

    New reports are staged, applied to the views, and committed last. A replay before the commit
    finds the same new reports, and views that already recorded the batch ID skip it. A replay after
    the commit finds no new reports. Views therefore count each report exactly once.
    """
    snapshots_table = warehouse.table(SNAPSHOTS)
    existing_snapshots = StoredSnapshots(warehouse)
    _backfill_views(warehouse, views)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(decode_status(batch_df)) as decoded_df:
            reports_df = decoded_df.filter(col("outcome") == "ok")
            # Count first to populate the cache, so the steps below do not each decode the batch.
            attempted_by_partition = dict(
                reports_df.groupBy(SNAPSHOTS.partition_value()).count().collect()
            )
            staged, rejected_count = run_concurrently(
                warehouse.spark,
                lambda: snapshots_table.stage(
                    get_new_reports(existing_snapshots, reports_df)
                ),
                lambda: quarantine_invalid_messages(
                    warehouse, STATUS_TOPIC, decoded_df
                ),
            )
            if views:
                new_reports_df = snapshots_table.read_staged(staged)
                _update_views(
                    warehouse,
                    views,
                    StatusBatch(
                        batch_id,
                        existing_snapshots,
                        new_reports_df,
                        batch_df,
                        decoded_df,
                    ),
                )
        snapshots_table.publish(staged, batches=_get_batch_count(snapshots_table) + 1)
        snapshots_table.merge_small_files(attempted_by_partition)
        counts = sum(attempted_by_partition.values()), staged.row_count, rejected_count
        log.info("%d reports attempted, %d inserted, %d bad", *counts)

    return consume_in_batches(
        messages_df, warehouse, "status_consumer", process_batch, pace
    )


def get_new_reports(
    existing_snapshots: StoredSnapshots, reports_df: DataFrame
) -> DataFrame:
    """Return the first delivery of each report not yet stored, in the snapshot schema."""
    deduped_df = first_per_key(reports_df, SNAPSHOTS.key, ["log_offset"])
    snapshots_df = deduped_df.select(
        *REPORT_COLUMNS, col("logged_at").alias("ingested_at")
    )
    return find_new_rows(
        existing_snapshots.around(reports_df, "observed_at"),
        snapshots_df,
        SNAPSHOTS.key,
    )


def _get_batch_count(table: Table) -> int:
    """Return the number of batches applied to the snapshot table or to a view."""
    return table.notes().get("batches", 0)


def _backfill_views(warehouse: Warehouse, views: Sequence[IncrementalView]) -> None:
    """Backfill views that are new or have missed batches, using the existing snapshots."""
    existing_snapshots = StoredSnapshots(warehouse)

    def backfill_view(view: IncrementalView) -> None:
        table = warehouse.table(view.layout)
        batch_count = _get_batch_count(existing_snapshots.live)
        missed_batches = batch_count - _get_batch_count(table)
        if not view.starts_from_stored:
            if missed_batches > 0:
                log.warning(
                    "%s lacks %d batches that ran without it",
                    view.layout.name,
                    missed_batches,
                )
        elif existing_snapshots.live.exists() and (
            missed_batches > 0 or not table.exists()
        ):
            empty_warehouse = Warehouse(
                warehouse.spark, new_scratch_path(warehouse.spark, "empty")
            )
            backfill_batch = StatusBatch(
                "start", StoredSnapshots(empty_warehouse), existing_snapshots.between()
            )
            table.overwrite(
                view.revise(empty_warehouse.table(view.layout), backfill_batch).rows,
                batches=batch_count,
            )

    run_concurrently(warehouse.spark, *[partial(backfill_view, view) for view in views])


def _update_views(
    warehouse: Warehouse, views: Sequence[IncrementalView], batch: StatusBatch
) -> None:
    commit_metadata = {
        "batch": batch.id,
        "batches": _get_batch_count(batch.known.live) + 1,
    }

    def update_view(view: IncrementalView) -> None:
        table = warehouse.table(view.layout)
        if table.notes().get("batch") == batch.id:
            table.publish(None, **commit_metadata)
        else:
            update = view.revise(table, batch)
            table.write(update.rows, update.replaced, **commit_metadata)

    run_concurrently(warehouse.spark, *[partial(update_view, view) for view in views])
