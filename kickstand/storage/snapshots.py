"""Time-range reads over exported, live and archived status snapshots."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from kickstand.functions.clock import (
    DAY,
    micros_to_date,
    day_number,
    floor_div,
    timestamp_literal,
    utc_date,
)
from kickstand.operators.frames import max_or_default
from kickstand.operators.merge import find_new_rows
from kickstand.storage.warehouse import SNAPSHOT_ARCHIVE, SNAPSHOTS, Warehouse

# If a batch spans more days than this, read whole partitions instead of one time range per day.
_MAX_TIME_RANGES = 64


def _observed_between(start: int | None, end: int | None) -> Column:
    observed_at = col("observed_at")
    condition = lit(True)
    if start is not None:
        condition &= observed_at >= timestamp_literal(start)
    if end is not None:
        condition &= observed_at < timestamp_literal(end)
    return condition


class ExportedSnapshots:
    """Snapshot reader over a DataFrame with any storage layout.

    Time ranges are in epoch microseconds and end-exclusive. Either bound may be omitted.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def latest_ingest(self) -> int:
        """Return the latest ingestion time, used as "now" to keep reports reproducible."""
        return max_or_default(self.rows, unix_micros("ingested_at"))

    def between(self, start: int | None = None, end: int | None = None) -> DataFrame:
        return self.rows.filter(_observed_between(start, end))

    def newest(
        self, condition: Column, min_rows: int, end: int | None = None
    ) -> DataFrame:
        """Return matching rows before `end`, including at least the latest `min_rows`."""
        return self.between(end=end).filter(condition)


class StoredSnapshots:
    """Equivalent of `ExportedSnapshots` for the live and archive tiers, with partition pruning."""

    def __init__(self, warehouse: Warehouse):
        self.live = warehouse.table(SNAPSHOTS)
        self.archive = warehouse.table(SNAPSHOT_ARCHIVE)

    def latest_ingest(self) -> int:
        return self.live.greatest("ingested_at")

    def between(self, start: int | None = None, end: int | None = None) -> DataFrame:
        return self.by_tier(start, end).drop("obs_date", "tier")

    def by_tier(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Like `between`, but include the `obs_date` and `tier` ('live' or 'archive') columns."""
        df = self._read(self._days(start, end))
        obs_date = col("obs_date")
        if start is not None:
            df = df.filter(obs_date >= utc_date(timestamp_literal(start)))
        if end is not None:
            df = df.filter(obs_date <= utc_date(timestamp_literal(end - 1)))
        return df.filter(_observed_between(start, end))

    def newest(
        self, condition: Column, min_rows: int, end: int | None = None
    ) -> DataFrame:
        """Widen the lookback from `end` exponentially until it covers `min_rows` matching rows."""
        days, lookback = self._days(None, end), 1
        while lookback < len(days):
            df = self.between(day_number(days[-lookback]) * DAY, end).filter(condition)
            if len(df.select(lit(1)).take(min_rows)) == min_rows:
                return df
            lookback *= 4
        return self.between(end=end).filter(condition)

    def around(
        self, rows: DataFrame, time_col: str, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Return a superset of the snapshots within `before` and `after` of any row's `time_col`.

        Both margins are in microseconds and must be less than a day.
        """
        if not self.live.exists():
            return self.live.read()
        ts = unix_micros(time_col)
        bounds_df = (
            rows.filter(ts.isNotNull())
            .groupBy(floor_div(ts, DAY))
            .agg(F.min(ts), F.max(ts))
        )
        ranges = [
            (min_ts - before, max_ts + after)
            for _, min_ts, max_ts in bounds_df.collect()
        ]
        candidates_df = self._read(
            micros_to_date(micros).isoformat()
            for start, end in ranges
            for micros in (*range(start, end, DAY), end)
        ).drop("obs_date", "tier")
        if not 0 < len(ranges) <= _MAX_TIME_RANGES:
            return candidates_df
        range_filters = [_observed_between(start, end + 1) for start, end in ranges]
        return candidates_df.filter(reduce(or_, range_filters))

    def _days(self, start: int | None, end: int | None) -> list[str]:
        days = sorted(
            {*self.live.partitions(), *self.archive.partitions()}, key=day_number
        )
        return [
            day
            for day in days
            if (start is None or day_number(day) >= start // DAY)
            and (end is None or day_number(day) * DAY < end)
        ]

    def _read(self, days: Iterable[str]) -> DataFrame:
        """Read the given daily partitions, deduplicating rows that exist in both tiers."""
        days = set(days)
        # A day is archived before it is removed from the live table, so list live files first to
        # avoid missing it.
        live_df = self.live.scan(days).withColumn("tier", lit("live"))
        archive_days = days.intersection(self.archive.partitions())
        if not archive_days:
            return live_df
        if overlap := archive_days.intersection(self.live.partitions()):
            in_both = col("obs_date").cast("string").isin(overlap)
            late_df = find_new_rows(
                self.archive.read(overlap), live_df.filter(in_both), SNAPSHOTS.key
            )
            live_df = live_df.filter(~in_both).union(late_df)
        return live_df.union(
            self.archive.scan(archive_days).withColumn("tier", lit("archive"))
        )


SnapshotHistory = ExportedSnapshots | StoredSnapshots
