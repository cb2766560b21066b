"""Message topics backed by Kafka or by a directory of Parquet files.

Producers supply rows with `topic`, `msg_key`, `msg_value` and `logged_at`. Consumers receive the
same columns plus `log_offset`, which orders messages within a key. Delivery is at-least-once.
"""

import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id
from pyspark.sql.types import StructType

from kickstand import schemas
from kickstand.operators.frames import create_literal_df
from kickstand.operators.ranking import row_index_in_partition
from kickstand.storage.files import Folder

MAX_BATCH_MESSAGES = 20_000_000
MAX_BATCH_BYTES = 1 << 30

_KAFKA_SCHEME = "kafka://"
_MESSAGE_SCHEMA = schemas.TABLE_SCHEMAS["topic_messages"]


class MessageSink(Protocol):
    """Destination for a producer's messages."""

    def publish(self, messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Send messages sorted by `order` within each key; return the acknowledged `msg_key`s."""


class ParquetTopic:
    """A topic stored as plain Parquet files, for deployments with a single producer and no broker.

    As in Kafka, ordering is only guaranteed per key: each batch writes a key's messages to one
    file. A batch is staged, then moved in whole to a directory named after its last offset.
    `headers_schema` declares extra columns to store with each message, and all offsets are greater
    than `after`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        headers_schema: str | None = None,
        after: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.folder = Folder(spark, path)
        self.schema = (
            f"{_MESSAGE_SCHEMA}, {headers_schema}"
            if headers_schema
            else _MESSAGE_SCHEMA
        )
        self.after = max(after, 0)

    def publish(self, messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
        base_offset = (
            max(map(int, self.folder.names("messages")), default=self.after) + 1
        )
        offset = base_offset + _encode_log_offset(
            row_index_in_partition(), spark_partition_id()
        )
        with_offsets_df = _repartition_by_key(messages_df, order).withColumn(
            "log_offset", offset
        )
        observation = Observation()
        staging_dir = f"incoming/{uuid.uuid4().hex}"
        observed_df = with_offsets_df.observe(
            observation, F.max("log_offset").alias("last")
        )
        observed_df.to(StructType.fromDDL(self.schema)).write.parquet(
            f"{self.path}/{staging_dir}"
        )
        if observation.get["last"] is None:
            return self._read([]).select("msg_key")
        batch_name = f"{observation.get['last']:020d}"
        self.folder.move(staging_dir, f"messages/{batch_name}")
        return self._read([batch_name]).select("msg_key")

    def read(self) -> DataFrame:
        return self._read(self.folder.names("messages"))

    def stream(self, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream from the earliest message, processing any backlog oldest file first."""
        reader = self.spark.readStream.schema(_MESSAGE_SCHEMA).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(f"{self.path}/messages/*")

    def _read(self, batch_names: Sequence[str]) -> DataFrame:
        if not batch_names:
            return create_literal_df(self.spark, [], self.schema)
        paths = [f"{self.path}/messages/{name}" for name in batch_names]
        return self.spark.read.schema(self.schema).parquet(*paths)


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str):
        self.spark = spark
        self.cluster = {"kafka.bootstrap.servers": bootstrap_servers}
        self.from_start = {
            **self.cluster,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }

    def publish(self, messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
        # The write fails unless the brokers acknowledge every record.
        writer = to_kafka_records(messages_df, order).write.format("kafka")
        writer.options(**self.cluster).option("kafka.acks", "all").save()
        return messages_df.select("msg_key")

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.from_start).load()
        )

    def stream(self, max_batch_messages: int = MAX_BATCH_MESSAGES) -> DataFrame:
        """Stream from the earliest offset, processing any backlog in bounded micro-batches."""
        reader = self.spark.readStream.format("kafka").options(**self.from_start)
        return from_kafka_records(
            reader.option("maxOffsetsPerTrigger", max_batch_messages).load()
        )


def open_topic(spark: SparkSession, uri: str, topic: str) -> ParquetTopic | KafkaTopic:
    """Open a Kafka topic for `kafka://<servers>`, or else a Parquet topic at `<uri>/<topic>`."""
    if uri.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, uri.removeprefix(_KAFKA_SCHEME), topic)
    return ParquetTopic(spark, f"{uri.rstrip('/')}/{topic}")


def to_kafka_records(messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Convert messages to Kafka records, routing each key to a single task.

    Kafka only preserves the order of a key's messages if one producer sends them all.
    """
    return _repartition_by_key(messages_df, order).select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        _encode_log_offset(col("offset"), col("partition")).alias("log_offset"),
        "topic",
        col("timestamp").alias("logged_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def _repartition_by_key(messages_df: DataFrame, order: Sequence[str]) -> DataFrame:
    return messages_df.repartition("msg_key").sortWithinPartitions(*order)


def _encode_log_offset(offset: Column, partition: Column) -> Column:
    """Make a per-partition offset globally unique by packing the partition id into the low bits."""
    return shiftleft(offset, 16) + partition
