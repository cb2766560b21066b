import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from kickstand.llm import minhash, queries
from kickstand.llm.components import find_min_id_components
from kickstand.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    compute_shingle_sets,
    compute_signatures,
)
from kickstand.llm.set_similarity import confirmed, find_cross_component_candidates
from kickstand.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    replace_words,
    find_connected_components,
    lower_ascii,
    generate_unique_words,
    collect_row_counts,
    words_of,
)


def shingles_of(text):
    words = words_of(lower_ascii(text))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_similar_pairs(sets, percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def reference_jaccard_dedup(corpus, percent):
    sets = [shingles_of(text) for text in corpus]
    components = find_connected_components(
        range(len(sets)), find_similar_pairs(sets, percent)
    )
    return Counter(
        (i, len(sets[i]), min_id, i == min_id) for i, min_id in components.items()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(queries.near_duplicate_components, spark, sample_dir)


def test_clusters_near_threshold_match_brute_force(as_if_large):
    rng = random.Random(3)
    variants = [
        generate_unique_words(seed, rng.randrange(60, 160)) for seed in range(6)
    ]
    for mark in range(200):
        parent = rng.choice(variants)
        positions = rng.sample(range(len(parent)), rng.randrange(4))
        variants.append(replace_words(parent, *positions, mark=mark))
    corpus = [
        *map(" ".join, variants),
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO",
        "a " * 9,
        "a " * 5,
        "a a",
    ]
    rng.shuffle(corpus)
    result = find_near_duplicates(
        make_documents(as_if_large, enumerate(corpus)), percent=85
    )
    assert collect_row_counts(result) == reference_jaccard_dedup(corpus, 85)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = generate_unique_words(0, 104)
    other = generate_unique_words(1, 104)
    long = generate_unique_words(2, 200_000)
    corpus = [
        short,
        short[:89],
        other,
        other[:88],
        long,
        replace_words(long, 9),
        long[:100_000],
    ]
    result = find_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, corpus))), percent=85
    )
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    counts = []

    def count_and_verify(candidates, sets, percent):
        counts.append(candidates.select("doc_id", "other_id").distinct().count())
        return confirmed(candidates, sets, percent)

    monkeypatch.setattr(minhash, "confirmed", count_and_verify)
    return counts


def test_comparisons_scale_linearly_with_duplicates_and_boilerplate(spark, compared):
    original = generate_unique_words(0, 150)
    boilerplate = generate_unique_words(1, 80)
    copies = [
        replace_words(original, n % 150, n * 7 % 150, mark=n) for n in range(1500)
    ]
    templated = [boilerplate + generate_unique_words(10 + n, 30) for n in range(1500)]
    docs = make_documents(
        spark, enumerate(map(" ".join, [*copies, original, *templated]))
    )
    assert find_near_duplicates(docs, percent=85).filter("kept").count() == 1501
    assert sum(compared) < 10 * 3000


def test_variants_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(9)
    original = generate_unique_words(0, 150)
    variants = [
        replace_words(original, *rng.sample(range(5, 145), 2), mark=n)
        for n in range(1200)
    ]
    corpus = list(map(" ".join, variants))
    result = find_near_duplicates(make_documents(spark, enumerate(corpus)), percent=85)
    assert collect_row_counts(result) == reference_jaccard_dedup(corpus, 85)
    assert sum(compared) < 25 * len(corpus)


def test_prefix_filter_finds_all_cross_component_pairs(as_if_large):
    rng = random.Random(4)
    sets = [set(rng.sample(range(14), rng.randrange(1, 14))) for _ in range(120)]
    rows = [(i, i % 7, sorted(items)) for i, items in enumerate(sets)]
    df = create_literal_df(
        as_if_large, rows, "doc_id long, component long, shingles array<long>"
    )
    actual = confirmed(find_cross_component_candidates(df, 80), df, 80).collect()
    expected = [(i, j) for i, j in find_similar_pairs(sets, 80) if (i - j) % 7]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_min_max_signatures_give_unbiased_jaccard_estimate():
    corpus = [
        " ".join(generate_unique_words(seed, 12)[offset:][:10])
        for seed in range(2000)
        for offset in (0, 2)
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(corpus), 5), permutations=32
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=(1, 2))
    assert estimates.mean() == pytest.approx(4 / 8, abs=0.005)
    assert np.var(estimates) < 0.5 * 0.5 / 64


def test_connected_components_of_chains_and_star_centered_on_max_id(as_if_large):
    shuffled = random.Random(5).sample(range(100, 130), 30)
    edges = [
        *pairwise(range(-10, 10)),
        *pairwise(shuffled),
        *((999, n) for n in range(200, 300)),
    ]
    result = find_min_id_components(
        create_literal_df(as_if_large, [*edges, (50, 50)], "a long, b long")
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_row_counts(result) == Counter(
        item for item in components.items() if item[0] != item[1]
    )


def test_dedup_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text = " ".join(generate_unique_words(0, 100))
    near_duplicate = " ".join(replace_words(generate_unique_words(0, 100), 50))
    rows = [
        (1, text),
        (1, text),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        [rows[0], *rows[4:]]
    )
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
