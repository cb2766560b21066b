"""Parse status feed polls. Each response is a full snapshot of the feed's stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, forall, isnull, lit, posexplode, when

from kickstand.functions.json_values import (
    as_text,
    as_long,
    extract_fields,
    extract_array,
    extract_records,
)
from kickstand.operators.frames import evaluate_once, with_parsed_json

# A station counts as changed when one of these fields differs from the previous poll.
TRACKED_FIELDS = ("num_bikes_available", "num_docks_available", "last_reported")


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add each poll's `outcome`: 'http_error', 'bad_json', 'bad_shape' or 'ok'.

    Valid polls also get a `records` array. A record without a station ID invalidates the whole
    poll, since that station would otherwise appear to have been removed from the feed.
    """
    records = extract_records("answer", "data.stations", ["station_id"])
    all_have_station_id = forall(
        records, lambda record: as_text(record["station_id"]).isNotNull()
    )
    outcome = (
        when(~coalesce(col("http_status").between(200, 299), lit(False)), "http_error")
        .when(isnull("answer"), "bad_json")
        .when(all_have_station_id, "ok")
        .otherwise("bad_shape")
    )
    classified = evaluate_once(
        with_parsed_json(polls, "body", "answer"), outcome=outcome
    )
    valid_records = when(
        col("outcome") == "ok", extract_array("answer", "data.stations")
    )
    return classified.withColumn("records", valid_records).drop("answer")


def explode_station_records(valid_polls: DataFrame) -> DataFrame:
    """Explode polls to one row per `record`, with `record_no`, `station_id` and tracked fields."""
    exploded_columns = posexplode("records").alias("record_no", "record")
    records = valid_polls.select("*", exploded_columns).drop("records")
    return evaluate_once(
        records, sent=extract_fields("record", ["station_id", *TRACKED_FIELDS])
    ).select(
        *records.columns,
        as_text(col("sent.station_id")).alias("station_id"),
        *[as_long(col("sent")[name]).alias(name) for name in TRACKED_FIELDS],
    )
