import math
import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import avg, lit

from kickstand.llm.simhash import (
    fingerprint,
    hamming_similarity,
    cluster_fingerprints,
    find_near_pairs,
)
from kickstand.operators.frames import create_literal_df
from tests.llm.corpora import (
    make_documents,
    replace_words,
    find_connected_components,
    generate_unique_words,
    collect_row_counts,
    words_of,
)

SCHEMA = "doc_id long, fingerprint long"


def signed(bits):
    return bits - (bits >> 63 << 64)


def by_counting_votes(text):
    bit_weights = [0] * 64
    for word, count in Counter(words_of((text or "").lower())).items():
        weight = round(min(len(word.encode()), 12) * (1 + math.log(count)))
        for bit in range(64):
            bit_weights[bit] += (
                weight if xxhash.xxh3_64_intdigest(word) >> bit & 1 else -weight
            )
    return signed(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_implementation(spark, sample_texts):
    corpus = [
        *list(sample_texts.values())[:30],
        None,
        "",
        " ",
        "ab cd",
        "É é\n😀",
        "x " * 900_000,
    ]
    result = make_documents(spark, enumerate(corpus)).select(
        "doc_id", fingerprint("text")
    )
    assert dict(result.collect()) == dict(enumerate(map(by_counting_votes, corpus)))


def test_similarity_decreases_with_fraction_of_changed_words(spark):
    rows = [
        (
            n_changed,
            " ".join(words),
            " ".join(replace_words(words, *range(n_changed), mark=seed)),
        )
        for seed in range(40)
        for words in [generate_unique_words(seed, 200)]
        for n_changed in (0, 4, 100, 200)
    ]
    pairs = create_literal_df(spark, rows, "changed int, one string, other string")
    similarities = pairs.withColumn(
        "alike", hamming_similarity(fingerprint("one"), fingerprint("other"))
    )
    means = dict(similarities.groupBy("changed").agg(avg("alike")).collect())
    assert means[0] == 1 and means[4] > 0.92 and 0.62 < means[100] < 0.76
    assert means[200] == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 256), (2, 16)])
def test_block_index_finds_all_pairs_within_hamming_radius(spark, radius, bucket_size):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        fingerprints.append(
            rng.choice(fingerprints[:20]) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = create_literal_df(spark, enumerate(map(signed, fingerprints)), SCHEMA)
    near_pairs = [
        (i, j, distance)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (distance := (fingerprints[i] ^ fingerprints[j]).bit_count()) <= radius
    ]
    representative_ids = set(map(fingerprints.index, fingerprints))
    expected = Counter(
        pair for pair in near_pairs if {pair[0], pair[1]} <= representative_ids
    )
    assert collect_row_counts(find_near_pairs(df, radius, bucket_size)) == expected
    clusters = cluster_fingerprints(df, radius, bucket_size).select(
        "doc_id", "class_id"
    )
    assert dict(clusters.collect()) == find_connected_components(
        range(len(fingerprints)), [pair[:2] for pair in near_pairs]
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(as_if_large):
    rows = [(1, 0), (2, 7), (2, 7), (None, 0), (3, None), (4, -1)]
    df = create_literal_df(as_if_large, rows, SCHEMA)
    extra_columns = {
        name: lit("extra") for name in ("row", "component", "mask", "class_id")
    }
    clusters = cluster_fingerprints(df.withColumns(extra_columns))
    assert clusters.columns == [*df.columns, *extra_columns]
    assert collect_row_counts(clusters, "doc_id", "class_id") == Counter(
        [(1, 1), (2, 1), (2, 1), (None, None), (3, 3), (4, 4)]
    )
    assert (
        cluster_fingerprints(df.limit(0)).count()
        == find_near_pairs(df.limit(0)).count()
        == 0
    )
