"""Outbox reports: pending backlog and delivery reconciliation against the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from kickstand.functions.clock import seconds_between
from kickstand.operators.ranking import top_n_rows
from kickstand.plans.tasks.relay import (
    OUTBOX_ORDER,
    get_delivered_events,
    message_key,
    event_topic,
)


def get_oldest_pending(outbox: DataFrame, limit: int = 100) -> DataFrame:
    """Return the oldest pending events, including those without a topic."""
    oldest = top_n_rows(outbox.filter(isnull("published_at")), OUTBOX_ORDER, limit)
    return oldest.select(
        "position", *outbox.drop("published_at").columns, event_topic().alias("topic")
    )


def summarize_backlog(outbox: DataFrame) -> DataFrame:
    """Summarize routability, pending events and publish latency per event type."""
    is_pending = isnull("published_at")
    delay = seconds_between("created_at", "published_at")
    return outbox.groupBy("event_type").agg(
        event_topic().isNotNull().alias("routable"),
        count("*").alias("event_count"),
        count_if(is_pending).alias("pending"),
        F.min(when(is_pending, col("created_at"))).alias("oldest_pending_at"),
        avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def find_delivery_discrepancies(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """Find message keys with an outbox/topic mismatch or more than one delivery."""
    delivered = (
        get_delivered_events(messages)
        .groupBy("msg_key")
        .agg(
            count_distinct("log_offset").alias("deliveries"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    outbox_status = outbox.select(
        message_key(), isnotnull("published_at").alias("marked")
    )
    delivery_count = zeroifnull("deliveries")
    finding = (
        when(isnull("marked"), "orphan")
        .when(col("marked") & (delivery_count == 0), "lost")
        .when(~col("marked") & (delivery_count > 0), "unmarked")
        .when(delivery_count > 1, "duplicate")
    )
    return (
        outbox_status.join(delivered, "msg_key", "full")
        .select(
            "msg_key",
            finding.alias("finding"),
            delivery_count.alias("deliveries"),
            "first_logged_at",
            "last_logged_at",
        )
        .filter(isnotnull("finding"))
    )
