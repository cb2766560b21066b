"""Temporal joins: as-of joins against a history and point-in-time joins against versioned rows.

Neither pairs a row with the full history of its key, so both stay near-linear for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
)

from kickstand.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    floor_to_multiple,
)
from kickstand.operators.frames import max_or_default
from kickstand.operators.sequences import explode_overlapping_slices, cumulative_frame
from kickstand.operators.skew import (
    SALT_COLUMN,
    join_many_to_many,
    lookup_join,
    salt_hot_keys,
)
from kickstand.scratch import materialize_as_parquet

# Long enough that a look-back or look-ahead of up to an hour duplicates few rows, and short enough
# to split a hot key: a key with one row per second has 14,400 rows per slice.
SLICE_MICROS = 4 * HOUR

# Maximum number of versions scanned per row, and the period lengths used to split longer histories.
SHORT_HISTORY_THRESHOLD = 32
_PERIOD_LENGTHS = (DAY, 10 * MINUTE, SECOND, SECOND // 1000, 1)


def interleave(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    look_back: int = 0,
    look_ahead: int = 0,
) -> tuple[DataFrame, list[str]]:
    """Union `probes` with the `history` rows they may match; both need a time column `at`.

    Returns the rows, flagged with `is_probe`, and the window partition columns. Each probe is in
    exactly one partition, which holds its key's history within the look-back and look-ahead range.
    """
    partition_cols = [*keys, "slice"]
    sliced_probes = probes.withColumn("slice", floor_div("at", SLICE_MICROS))
    sliced_history = explode_overlapping_slices(
        history, "at", SLICE_MICROS, look_back, look_ahead
    ).drop("own")
    sliced_probes, sliced_history = salt_hot_keys(
        sliced_probes, sliced_history.dropna(subset=list(keys)), partition_cols
    )
    interleaved = sliced_probes.withColumn("is_probe", lit(True)).unionByName(
        sliced_history.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )
    return interleaved, [*partition_cols, SALT_COLUMN]


def as_of_frame(partition_cols: Sequence[str], forward: bool = False) -> WindowSpec:
    """Return a window over interleaved rows covering all history at or before the current row.

    With `forward`, it covers all history at or after the current row instead.
    """
    time_order = col("at").desc() if forward else col("at")
    return cumulative_frame(
        Window.partitionBy(*partition_cols).orderBy(time_order, "is_probe")
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    forward: bool = False,
) -> DataFrame:
    """Add `match` to each probe: the latest history row for its key at or before the probe's `at`.

    With `forward`, match the earliest row at or after it instead. `match` is a struct of the
    history's non-key columns, or null if no such row is less than `tolerance` away.
    """
    values = struct(*[name for name in history.columns if name not in keys])
    packed_history = history.select(*keys, "at", values.alias("match"))
    range_kwargs = {"look_ahead": tolerance} if forward else {"look_back": tolerance}
    interleaved, partition_cols = interleave(
        probes, packed_history, keys, **range_kwargs
    )
    nearest = last("match", ignorenulls=True).over(as_of_frame(partition_cols, forward))
    matched = interleaved.withColumn("match", nearest).filter("is_probe")
    within_tolerance = F.abs(col("at") - col("match.at")) < tolerance
    return matched.select(
        *probes.columns, when(within_tolerance, col("match")).alias("match")
    )


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    timestamp_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add `version` to each row: the `id` and `attributes` valid for its key at `timestamp_col`.

    A version is valid over [`valid_from`, `valid_to`); a null `valid_to` is open-ended. If versions
    overlap, the highest id is used. If none applies, `version` is null.

    Each row selects from one short array of candidates, so the join never fans out. That array is
    usually the key's full history. If any history is too long, time is split into progressively
    finer periods until each contains only a few versions.
    """
    start = unix_micros("valid_from").alias("start")
    end = unix_micros("valid_to").alias("end")
    spans = (
        versions.filter(isnotnull(key))
        .groupBy(key, start, end)
        .agg(F.max(struct("id", *attributes)).alias("version"))
    )
    event_micros = unix_micros(timestamp_col)
    keyed_rows = rows
    join_keys = [key]
    for period_length in _PERIOD_LENGTHS:
        if (
            max_or_default(spans.groupBy(*join_keys).count(), "count")
            <= SHORT_HISTORY_THRESHOLD
        ):
            break
        join_keys = [*join_keys, f"_period_{period_length}"]
        keyed_rows = keyed_rows.withColumn(
            join_keys[-1], floor_to_multiple(event_micros, period_length)
        )
        spans = materialize_as_parquet(
            _clip_spans_to_periods(
                spans,
                materialize_as_parquet(keyed_rows.select(*join_keys).distinct()),
                period_length,
            )
        )

    def is_valid(span: Column) -> Column:
        return (span["start"] <= event_micros) & (
            span["end"].isNull() | (event_micros < span["end"])
        )

    versions_desc = sort_array(
        collect_list(struct("version", "start", "end")), asc=False
    )
    candidates = spans.groupBy(*join_keys).agg(versions_desc.alias("candidates"))
    version = get(F.filter("candidates", is_valid), 0)["version"]
    return lookup_join(keyed_rows, candidates, join_keys, "left").select(
        *rows.columns, version.alias("version")
    )


def _clip_spans_to_periods(
    spans: DataFrame, periods: DataFrame, period_length: int
) -> DataFrame:
    """Clip spans to each of the `periods`, collapsing all spans that cover a full period into one.

    A span's first and last periods are matched with an equi-join. Only spans with full periods in
    between need a range join, and unless versions overlap there are fewer of those than periods.
    """
    *parent_keys, period_col = periods.columns
    first_period = floor_to_multiple("start", period_length)
    last_period = floor_to_multiple(col("end") - 1, period_length)
    boundary_spans = spans.withColumn(
        period_col, explode(array_distinct(array(first_period, last_period)))
    )
    long_spans = spans.filter(
        last_period.isNull() | (last_period - first_period > period_length)
    )
    interior_spans = join_many_to_many(periods, long_spans, parent_keys).filter(
        (col(period_col) > first_period)
        & (last_period.isNull() | (col(period_col) < last_period))
    )
    return (
        lookup_join(boundary_spans, periods, periods.columns, "left_semi")
        .unionByName(interior_spans)
        .withColumn("start", greatest("start", period_col))
        .withColumn("end", least("end", col(period_col) + period_length))
        .filter(col("start") < col("end"))
        .groupBy(*periods.columns, "start", "end")
        .agg(F.max("version").alias("version"))
    )
