"""Parse weather archive responses: parallel arrays of time, temperature and precipitation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    greatest,
    isnull,
    least,
    posexplode,
    when,
)

from kickstand.functions.clock import from_local_time, parse_local_time
from kickstand.functions.json_values import as_number, as_text, extract_array
from kickstand.operators.frames import evaluate_once, with_parsed_json

_HOURLY_ARRAY_FIELDS = ("time", "temperature_2m", "precipitation")
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"


def parse_responses(fetches: DataFrame) -> DataFrame:
    """Add the three hourly arrays, and set `problem` for invalid JSON or a missing array."""
    hourly_arrays = {
        name: extract_array("answer", f"hourly.{name}") for name in _HOURLY_ARRAY_FIELDS
    }
    parsed = evaluate_once(with_parsed_json(fetches, "body", "answer"), **hourly_arrays)
    error_code = when(isnull("answer"), "bad_json").when(
        greatest(*map(isnull, _HOURLY_ARRAY_FIELDS)), "missing_list"
    )
    return parsed.select(
        *fetches.columns, *_HOURLY_ARRAY_FIELDS, error_code.alias("problem")
    )


def explode_hourly_entries(
    responses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode the hourly arrays to one row per index `entry_no`, dropping invalid timestamps.

    The arrays are truncated to the shortest of the three. Each row keeps its response's
    `fetch_id`, `fetched_at` and `passthrough_columns`.
    """
    fetch_columns = ["fetch_id", "fetched_at", *passthrough_columns]
    zipped = F.slice(
        arrays_zip(*_HOURLY_ARRAY_FIELDS),
        1,
        least(*map(array_size, _HOURLY_ARRAY_FIELDS)),
    )
    entries = responses.select(
        *fetch_columns, posexplode(zipped).alias("entry_no", "entry")
    )
    entries_with_time = evaluate_once(entries, time=as_text(col("entry.time")))
    return entries_with_time.select(
        *fetch_columns,
        "entry_no",
        from_local_time(parse_local_time(col("time"), _TIMESTAMP_PATTERN), "UTC").alias(
            "observed_at"
        ),
        as_number(col("entry.temperature_2m")).alias("temperature_c"),
        as_number(col("entry.precipitation")).alias("precipitation_mm"),
    ).filter(col("observed_at").isNotNull())
