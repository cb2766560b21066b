"""Upsert fetched weather data into the hourly table."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, isnull, rank

from kickstand import schemas
from kickstand.functions.clock import month_start, utc_date
from kickstand.operators.merge import upsert
from kickstand.parallel import run_concurrently
from kickstand.plans.weather.hours import MEASURE_COLUMNS
from kickstand.sources.weather import explode_hourly_entries, parse_responses
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import WEATHER, Warehouse, bump_revisions

log = logging.getLogger(__name__)

QUARANTINED_RESPONSES_LAYOUT = TableSpec(
    "quarantined_weather_fetches",
    f"{schemas.TABLE_SCHEMAS['weather_fetches']}, problem string",
    ("fetch_id",),
)


def upsert_entries(
    weather: DataFrame, entries: DataFrame, *order_columns: str
) -> DataFrame:
    """Upsert entries into `weather`, keeping the latest per hour even if it contains nulls.

    Entries are ordered by `order_columns`, if any, and then by fetch order.
    `loaded_at` records when an hour was first loaded, so updates do not change it.
    """
    updates = entries.withColumn("loaded_at", col("fetched_at"))
    order_by = [*order_columns, "fetched_at", "fetch_id", "entry_no"]
    return upsert(weather, updates, WEATHER.key, MEASURE_COLUMNS, order_by)


def backfill_weather(
    warehouse: Warehouse, fetches: DataFrame, batch_column: str | None = None
) -> int:
    """Upsert fetched responses into the weather table and return the number of entries applied.

    If `batch_column` is given, the single write is equivalent to running one backfill per value
    of that column, in ascending order.
    """
    responses = parse_responses(fetches)
    order_columns = [batch_column] if batch_column else []
    entries, invalid_responses = explode_hourly_entries(
        responses, *order_columns
    ), responses.dropna(subset="problem")
    if batch_column:
        invalid_responses = _deduplicate_across_batches(invalid_responses, batch_column)
    weather_table = warehouse.table(WEATHER)
    quarantine_table = warehouse.table(QUARANTINED_RESPONSES_LAYOUT)
    existing = weather_table.read()
    month = month_start(utc_date("observed_at")).cast("string")
    (applied_count, affected_months), staged, quarantined_count = run_concurrently(
        warehouse.spark,
        entries.agg(count("*"), collect_set(month)).first,
        lambda: weather_table.stage(upsert_entries(existing, entries, *order_columns)),
        lambda: quarantine_table.insert_absent(invalid_responses),
    )
    weather_table.publish(
        staged, existing, revisions=bump_revisions(weather_table, affected_months)
    )
    log.info(
        "applied %d weather entries; quarantined %d answers",
        applied_count,
        quarantined_count,
    )
    return applied_count


def count_entries_per_batch(fetches: DataFrame, batch_column: str) -> dict[int, int]:
    """Count the entries a backfill applies per `batch_column` value, omitting empty batches."""
    return dict(
        explode_hourly_entries(parse_responses(fetches), batch_column)
        .groupBy(batch_column)
        .count()
        .collect()
    )


def _deduplicate_across_batches(responses: DataFrame, batch_column: str) -> DataFrame:
    """Drop responses whose `fetch_id` appears in an earlier batch. Null IDs are always kept."""
    fetch_window = Window.partitionBy("fetch_id").orderBy(batch_column)
    ranked = responses.withColumn("_rank", rank().over(fetch_window))
    return ranked.filter((col("_rank") == 1) | isnull("fetch_id")).drop("_rank")
