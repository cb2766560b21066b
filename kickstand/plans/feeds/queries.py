"""Queries over the polls and status messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.frames import ensure_parallelism
from kickstand.plans.feeds import deliveries, health
from kickstand.plans.feeds.changes import PollHistory
from kickstand.sources.tables import Tables


def status_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's outcome and the share of its stations skipped as unchanged."""
    return health.build_poll_log(PollHistory(_read_polls(spark, data_dir)))


def feed_station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that vanish from a feed, reappear, or report a decreasing timestamp."""
    return health.detect_station_anomalies(PollHistory(_read_polls(spark, data_dir)))


def feed_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a feed kept serving the same response.

    A stuck feed looks healthy to the poller while its data goes stale.
    """
    return health.find_stuck_runs(_read_polls(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which every poll of a feed failed, along with the recovery time."""
    return health.find_outages(PollHistory(_read_polls(spark, data_dir)))


def status_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode status messages into typed report columns, flagging tombstones and invalid messages.

    Applies the same decoding as the consumers and returns one row per log offset.
    """
    return deliveries.deduplicate_status_messages(Tables(spark, data_dir).messages)


def conflicting_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with the same key but different payloads, of which only the first is stored."""
    tables = Tables(spark, data_dir)
    return deliveries.find_conflicting_reports(tables.messages, tables.snapshots)


def flooding_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that send at least two percent of all status messages."""
    return deliveries.find_hot_keys(Tables(spark, data_dir).messages)


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(Tables(spark, data_dir).polls, "poll_id")
