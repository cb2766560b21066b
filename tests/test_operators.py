"""Test the generic operators against brute-force results on data with a hot key."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_seconds,
)

from kickstand.functions.clock import HOUR, floor_div
from kickstand.operators import checks, merge
from kickstand.operators import temporal
from kickstand.operators.frames import create_literal_df
from kickstand.operators.quantiles import exact_quantiles
from kickstand.operators.ranking import (
    with_global_row_number,
    with_global_running_total,
)
from kickstand.operators.sequences import (
    merge_disjoint_spans,
    with_previous_row,
    with_running_total,
)
from kickstand.operators.skew import (
    SALT_COLUMN,
    join_many_to_many,
    lookup_join,
    salt_hot_keys,
)
from kickstand.operators.temporal import (
    SHORT_HISTORY_THRESHOLD,
    as_of_join,
    point_in_time_join,
)
from tests.builders import rows_of

EVENT_SCHEMA = "key string, at bigint, value bigint"


def generate_events(seed: int, step: int = 1) -> list[tuple]:
    """Generate random events, sorted by and unique on (key, time)."""
    rng = Random(seed)
    rows_per_key = {"hot": 120, "lone": 1, "thin": 9}
    return [
        (key, ts * step, rng.randint(-50, 50))
        for key, row_count in rows_per_key.items()
        for ts in sorted(rng.sample(range(-100, 100), row_count))
    ]


def filter_by_key(rows: list[tuple], key: str) -> list[tuple]:
    return [row for row in rows if row[0] == key]


def test_global_row_number_and_running_total_span_partitions(as_if_large):
    rows = generate_events(1)
    numbered_df = with_global_row_number(
        create_literal_df(as_if_large, rows[::-1], EVENT_SCHEMA), ["key", "at"]
    )
    totals_df = with_global_running_total(
        numbered_df, ["key", "at"], col("value"), "total"
    )
    expected_totals = accumulate(value for *_, value in rows)
    assert rows_of(totals_df, "position", "total") == list(
        enumerate(expected_totals, 1)
    )


def test_running_total_and_previous_row_span_buckets_including_empty_ones(as_if_large):
    rows = generate_events(2)
    window_args = (["key"], floor_div("at", 7), ["at"])
    totals_df = with_running_total(
        create_literal_df(as_if_large, rows, EVENT_SCHEMA),
        *window_args,
        col("value"),
        "total"
    )
    expected = []
    for key, ts, value in rows:
        prior_values = [row[2] for row in filter_by_key(rows, key) if row[1] < ts]
        expected.append(
            (
                key,
                ts,
                sum(prior_values) + value,
                prior_values[-1] if prior_values else None,
            )
        )
    lagged_df = with_previous_row(totals_df, *window_args, ["value"])
    assert rows_of(lagged_df, "key", "at", "total", "previous.value") == expected


@pytest.mark.parametrize("gap", [0, 2, 30])
def test_spans_merge_across_multiple_buckets(as_if_large, gap):
    spans = [(key, ts, ts + 1, 1) for key, ts, _ in generate_events(3)]
    expected = []
    for key, start, end, count in spans:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, _, previous_count = expected.pop()
            count += previous_count
        expected.append((key, start, end, count))
    spans_df = create_literal_df(
        as_if_large, spans, "key string, start bigint, end bigint, count bigint"
    )
    assert (
        rows_of(merge_disjoint_spans(spans_df, ["key"], gap, 9, {"count": F.sum}))
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_within_tolerance(as_if_large, forward):
    left_rows = generate_events(4, HOUR // 4)
    right_rows = generate_events(5, HOUR // 2)
    sign = 1 if forward else -1

    def find_nearest_ts(key: str, ts: int) -> int | None:
        candidates = [
            row[1]
            for row in filter_by_key(right_rows, key)
            if 0 <= sign * (row[1] - ts) < HOUR
        ]
        return min(candidates, key=lambda candidate: abs(candidate - ts), default=None)

    input_dfs = [
        create_literal_df(as_if_large, rows, EVENT_SCHEMA)
        for rows in (left_rows, right_rows)
    ]
    joined_df = as_of_join(*input_dfs, ["key"], HOUR, forward).withColumn(
        "found", col("match.at")
    )
    assert rows_of(joined_df, "key", "at", "found") == [
        (key, ts, find_nearest_ts(key, ts)) for key, ts, _ in left_rows
    ]


@pytest.mark.parametrize(
    "history, step",
    [
        (SHORT_HISTORY_THRESHOLD // 2, HOUR),
        (SHORT_HISTORY_THRESHOLD * 2, HOUR),
        (SHORT_HISTORY_THRESHOLD * 4, 1),
    ],
)
def test_point_in_time_join_selects_highest_valid_version(as_if_large, history, step):
    rng = Random(history)
    rows = generate_events(9, step)
    versions = [("hot", -1, 0, None)]
    for version_id in range(history):
        start = rng.randrange(-90, 90) * step
        versions.append(("hot", version_id, start, start + rng.randint(-2, 30) * step))

    def find_valid_version(key: str, ts: int) -> int | None:
        candidates = [
            version for version in filter_by_key(versions, key) if version[2] <= ts
        ]
        return max(
            (
                candidate_id
                for _, candidate_id, _, end in candidates
                if end is None or ts < end
            ),
            default=None,
        )

    validity_cols = {
        "valid_from": timestamp_micros("start"),
        "valid_to": timestamp_micros("end"),
    }
    versions_df = create_literal_df(
        as_if_large, versions, "key string, id int, start bigint, end bigint"
    )
    events_df = create_literal_df(as_if_large, rows, EVENT_SCHEMA).withColumn(
        "instant", timestamp_micros("at")
    )
    joined_df = point_in_time_join(
        events_df, versions_df.withColumns(validity_cols), "key", "instant", []
    )
    assert rows_of(joined_df, "key", "at", "version.id") == [
        (key, ts, find_valid_version(key, ts)) for key, ts, _ in rows
    ]


def test_point_in_time_join_avoids_row_explosion_on_long_history(spark, monkeypatch):
    pair_counts = []

    def join_spy(*args):
        pairs_df = join_many_to_many(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    def make_hourly_timestamp(name: str, offset_hours: float):
        return timestamp_seconds((col("id") + offset_hours) * 3600).alias(name)

    monkeypatch.setattr(temporal, "join_many_to_many", join_spy)
    hourly_df = spark.range(5000).withColumn("key", lit("hot"))
    versions_df = hourly_df.select(
        "*",
        make_hourly_timestamp("valid_from", 0),
        make_hourly_timestamp("valid_to", 1),
    )
    joined_df = point_in_time_join(
        hourly_df.select("*", make_hourly_timestamp("at", 0.5)),
        versions_df,
        "key",
        "at",
        [],
    )
    assert joined_df.filter("id = version.id").count() == 5000
    assert sum(pair_counts) < 5000


def test_many_to_many_join_spreads_high_fanout_key_across_partitions(as_if_large):
    df = as_if_large.range(9).withColumn("key", col("id") * 0)
    joined_df = join_many_to_many(df, df.toDF("other", "key"), ["key"])
    assert rows_of(joined_df, "id", "other") == [
        (a, b) for a in range(9) for b in range(9)
    ]
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_exact_quantiles_match_numpy(as_if_large):
    rows = generate_events(6)
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.95, "most": 1.0}
    quantiles_df = exact_quantiles(
        create_literal_df(as_if_large, rows, EVENT_SCHEMA),
        ["key"],
        "value",
        probabilities,
        8,
    )
    for key, *quantiles in rows_of(quantiles_df):
        values = [value for *_, value in filter_by_key(rows, key)]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
    assert quantiles_df.count() == 3


def test_only_hot_keys_are_salted(as_if_large):
    lookup_df = create_literal_df(as_if_large, [("hot",), ("thin",)], "key string")
    salted_df, lookup_df = salt_hot_keys(
        create_literal_df(as_if_large, generate_events(7), EVENT_SCHEMA),
        lookup_df,
        ["key"],
    )
    assert max(Counter(rows_of(salted_df, "key", SALT_COLUMN)).values()) <= 20
    assert Counter(rows_of(lookup_df, "key")) == {("hot",): 12, ("thin",): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(as_if_large, how):
    events_df = create_literal_df(
        as_if_large, [*generate_events(8), *[(None, 0, 0)] * 30], EVENT_SCHEMA
    )
    lookup_df = create_literal_df(
        as_if_large, [("hot", 1), ("hot", 2), (None, 3)], "key string, extra int"
    )
    assert rows_of(lookup_join(events_df, lookup_df, ["key"], how)) == rows_of(
        events_df.join(lookup_df, "key", how)
    )


def test_upsert_keeps_original_metadata_and_latest_values(spark):
    target_df = create_literal_df(
        spark,
        [("a", 1, "stored"), ("b", 1, "stored")],
        "key string, value int, origin string",
    )
    staged_df = create_literal_df(
        spark,
        [
            ("a", None, "second", 2),
            ("a", 5, "first", 1),
            ("c", 7, "second", 2),
            ("c", 6, "first", 1),
        ],
        "key string, value int, origin string, turn int",
    )
    merged_df = merge.upsert(target_df, staged_df, ["key"], ["value"], ["turn"])
    assert rows_of(merged_df) == [
        ("a", None, "stored"),
        ("b", 1, "stored"),
        ("c", 7, "first"),
    ]
    assert rows_of(
        merge.upsert(merged_df, staged_df, ["key"], ["value"], ["turn"])
    ) == rows_of(merged_df)


def test_checks_count_failing_values_and_rows_and_skip_nulls_except_not_null(spark):
    models = {
        "rides": create_literal_df(
            spark, [(kind,) for kind in ("a", "a", "a", "B", None, None)], "kind string"
        ),
        "kinds": create_literal_df(spark, [("B",)], "kind string"),
    }
    quality_checks = [
        checks.not_null("rides", "kind"),
        checks.unique("rides", "kind"),
        checks.accepted_values("rides", "kind", ["a", "b"]),
        checks.satisfies("rides", "kind", "short", lambda kind: length(kind) == 1),
        checks.relationship("rides", "kind", "listed", ("kinds", "kind")),
    ]
    report_df = checks.summarize_checks(
        checks.find_violations(models, quality_checks), quality_checks
    )
    assert rows_of(report_df, "test_name", "failures", "failing_rows", "passed") == [
        ("accepted_values", 1, 1, False),
        ("listed", 3, 3, False),
        ("not_null", 2, 2, False),
        ("short", 0, 0, True),
        ("unique", 1, 3, False),
    ]
