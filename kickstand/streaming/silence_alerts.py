"""Alerts for stations that stop reporting, triggered by a timeout rather than by a message.

Time is measured by log timestamps, not the wall clock. Per-minute heartbeats are stored for each
station, so a late message, however late, retracts or updates the alert that its absence raised.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, least
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    timestamp_literal,
    add_micros,
)
from kickstand.plans.status.timeline import MAX_REPORT_GAP
from kickstand.schemas import STATUS_TOPIC
from kickstand.scratch import cached
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import Warehouse, partition_by_hour
from kickstand.streaming.runner import Pace, consume_in_batches

# Log partitions lag slightly behind one another. Waiting this long avoids most alert retractions.
GRACE_PERIOD = 5 * MINUTE

STATION_HEARTBEATS = TableSpec(
    "heard_minutes",
    "station_id string, last_heard_at timestamp",
    ("station_id", "last_heard_at"),
    partition_by_hour("last_heard_at"),
    tracked=("last_heard_at",),
)
SILENCE_ALERTS = TableSpec(
    "silence_alerts",
    "station_id string, last_heard_at timestamp, overdue_at timestamp",
    ("station_id", "last_heard_at"),
    partition_by_hour("last_heard_at"),
)


def detect_silences(heartbeats_df: DataFrame, now: int) -> DataFrame:
    """Return one row per station heartbeat followed by 20 full clock minutes without another."""
    station_window = Window.partitionBy("station_id").orderBy("last_heard_at")
    gap_end = least(
        lead(_heartbeat_minute()).over(station_window),
        timestamp_literal(now - GRACE_PERIOD),
    )
    gaps_df = heartbeats_df.withColumns(
        {
            "overdue_at": add_micros(_heartbeat_minute(), MAX_REPORT_GAP + MINUTE),
            "ended": gap_end,
        }
    )
    return gaps_df.filter(col("overdue_at") <= col("ended")).drop("ended")


def monitor_silences(
    warehouse: Warehouse, messages_df: DataFrame, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Keep the alerts in sync with `detect_silences` over all messages, in any arrival order.

    Each batch recomputes the hourly partitions containing its messages and the previous `as_of`
    time, plus the hour before each.
    """
    heartbeats_table = warehouse.table(STATION_HEARTBEATS)
    alerts_table = warehouse.table(SILENCE_ALERTS)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        status_df = batch_df.filter(
            (col("topic") == STATUS_TOPIC) & isnotnull("msg_key")
        )
        heartbeats_df = status_df.select("msg_key", "logged_at").toDF(
            *STATION_HEARTBEATS.key
        )
        with cached(_get_latest_per_minute(heartbeats_df)) as latest_df:
            if not (affected_partitions := heartbeats_table.partitions_of(latest_df)):
                return
            existing_df = heartbeats_table.read(affected_partitions)
            heartbeats_table.write(
                _get_latest_per_minute(existing_df.union(latest_df)), existing_df
            )

        now = heartbeats_table.greatest("last_heard_at")
        changed_hours = {
            *map(int, affected_partitions),
            alerts_table.notes().get("as_of", now) // HOUR,
        }
        alert_partitions = {
            str(hour + offset) for hour in changed_hours for offset in (-1, 0)
        }
        alerts_df = detect_silences(
            heartbeats_table.read(
                alert_partitions | {str(hour + 1) for hour in changed_hours}
            ),
            now,
        )
        partition_filter = SILENCE_ALERTS.partition_value().isin(alert_partitions)
        alerts_table.write(
            alerts_df.filter(partition_filter),
            alerts_table.read(alert_partitions),
            as_of=now,
        )

    return consume_in_batches(
        messages_df, warehouse, "silence_alerts", process_batch, trigger_config
    )


def _heartbeat_minute() -> Column:
    return floor_timestamp("last_heard_at", MINUTE)


def _get_latest_per_minute(heartbeats_df: DataFrame) -> DataFrame:
    """Keep the latest heartbeat per station and minute, so high-volume stations cause no skew."""
    by_minute = heartbeats_df.groupBy("station_id", _heartbeat_minute().alias("minute"))
    return by_minute.agg(F.max("last_heard_at").alias("last_heard_at")).drop("minute")
