import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from kickstand.llm import exact, queries, steps
from kickstand.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    lower_ascii,
    collect_row_counts,
)


def reference_exact_dedup(rows, choose_keep_id):
    for doc_id, text in rows:
        matching_ids = [
            i
            for i, other_text in rows
            if i is not None and lower_ascii(other_text) == lower_ascii(text)
        ]
        keep_id, group_size = (
            (None, 1)
            if doc_id is None
            else (choose_keep_id(matching_ids), len(matching_ids))
        )
        digest = hashlib.sha256(lower_ascii(text).encode()).digest()
        yield doc_id, keep_id, group_size, doc_id == keep_id, digest


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(queries.exact_duplicate_groups, spark, sample_dir)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 4)]
)
def test_multilevel_tree_merge_matches_brute_force(as_if_large, keep, choose, fan_in):
    rng = random.Random(2)
    texts = [
        rng.choice(["Hot", "hOT", f"text {rng.randrange(150)}"]) for _ in range(900)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS], -5),
        (2**63 - 1, "hot"),
        (-(2**63), "hot"),
    ]
    rows += [(None, "hot"), (None, "hot"), (7000, "twice"), (7000, "twice")]
    session = as_if_large.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "20")
    session.conf.set("spark.kickstand.rowsPerLane", "10")
    result_df = find_exact_duplicates(
        make_documents(session, rows).repartition(9), keep, fan_in=fan_in
    )
    assert collect_row_counts(result_df) == Counter(reference_exact_dedup(rows, choose))


def test_distinguishes_long_texts_by_last_character_or_case(spark):
    long_prefix = "word " * 1_000_000
    docs = make_documents(
        spark, enumerate([long_prefix + "a", long_prefix + "b", long_prefix + "A"])
    )
    assert collect_row_counts(find_exact_duplicates(docs), "keep_id") == {
        (0,): 2,
        (1,): 1,
    }
    assert collect_row_counts(find_exact_duplicates(docs, fold_case=False), "kept") == {
        (True,): 3
    }


def test_digest_collisions_with_different_checksums_are_not_merged():
    digest = b"d" * 32
    entries = [
        (digest + b"x" * 12, 5, 1),
        (digest + b"y" * 12, 1, 1),
        (digest + b"x" * 12, 3, 2),
    ]
    merged = exact._merge_runs(np.array(entries, exact._ENTRY_DTYPE))
    assert merged[["rank", "members"]].tolist() == [(3, 3), (1, 1)]


@pytest.mark.parametrize("broadcast_limit", [0, steps.MAX_BROADCAST_BYTES])
def test_drop_duplicates_keeps_one_full_row_per_group(
    as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", broadcast_limit)
    rows = [
        ("x", 1, "a"),
        ("w", 1, "a"),
        ("y", 2, "A"),
        (None, 3, None),
        ("z", 4, ""),
        ("n", None, "a"),
    ]
    docs = make_documents(as_if_large, rows, "source string, doc_id long, text string")
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "source", "doc_id", "text") == Counter(
        [rows[1], rows[3], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0
