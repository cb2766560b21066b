"""Dead-letter tables for malformed messages, so they neither block a consumer nor get lost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kickstand import schemas
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import Warehouse, partition_by_day


def get_quarantine_spec(topic: str) -> TableSpec:
    """Return a topic's quarantine table spec. One table per topic avoids concurrent writers."""
    name = f"quarantined_{topic.replace('.', '_')}"
    return TableSpec(
        name,
        schemas.TABLE_SCHEMAS["topic_messages"],
        ("log_offset",),
        partition_by_day("logged_at"),
    )


def quarantine_invalid_messages(
    warehouse: Warehouse, topic: str, decoded_df: DataFrame
) -> int:
    """Store a batch's invalid messages, deduplicated by offset, and return the number inserted."""
    invalid_df = decoded_df.filter(col("outcome") == "bad").dropDuplicates(
        ["log_offset"]
    )
    return warehouse.table(get_quarantine_spec(topic)).insert_absent(invalid_df)
