"""Hourly rollup of bikes and docks per station.

The table stores sums instead of means, plus the time of the last snapshot, so that partial
aggregates for the same hour can be merged. This lets batch and streaming jobs share one table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from kickstand.functions.clock import HOUR, floor_timestamp
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import partition_by_day

_STOCK_COLUMNS = {"bikes": "num_bikes_available", "docks": "num_docks_available"}

HOURLY_ROLLUP_LAYOUT = TableSpec(
    "station_status_hourly",
    """station_id string, hour timestamp, reports bigint, last_at timestamp,
    min_bikes int, max_bikes int, sum_bikes bigint, last_bikes int,
    min_docks int, max_docks int, sum_docks bigint, last_docks int""",
    ("hour", "station_id"),
    partition_by_day("hour"),
    clustered=True,
)


def aggregate_hourly(
    snapshots: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Aggregate `snapshots` per station and hour, merging in any `existing` rollup rows.

    `existing` must not already include these snapshots, or they are counted twice.
    """
    new_partials = snapshots.select(
        "station_id",
        floor_timestamp("observed_at", HOUR).alias("hour"),
        lit(1).alias("reports"),
        col("observed_at").alias("last_at"),
        *[
            col(source_col).alias(f"{measure}_{stock}")
            for stock, source_col in _STOCK_COLUMNS.items()
            for measure in ("min", "max", "sum", "last")
        ],
    )
    agg_funcs = {
        "min": F.min,
        "max": F.max,
        "sum": F.sum,
        "last": lambda name: max_by(name, "last_at"),
    }
    partials = new_partials if existing is None else existing.unionByName(new_partials)
    return partials.groupBy("station_id", "hour").agg(
        F.sum("reports").alias("reports"),
        F.max("last_at").alias("last_at"),
        *[
            agg_func(f"{measure}_{stock}").alias(f"{measure}_{stock}")
            for stock in _STOCK_COLUMNS
            for measure, agg_func in agg_funcs.items()
        ],
    )


def with_means(rollup: DataFrame) -> DataFrame:
    """Return the rollup for consumers, with means in place of the stored sums."""
    columns = ["station_id", "hour", "reports"]
    for stock in _STOCK_COLUMNS:
        mean = (col(f"sum_{stock}") / col("reports")).alias(f"avg_{stock}")
        columns += [f"min_{stock}", f"max_{stock}", mean, f"last_{stock}"]
    return rollup.select(*columns)
