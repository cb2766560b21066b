import random
from collections import Counter

import numpy as np
import pytest

from kickstand.llm import queries, texts
from kickstand.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    replace_words,
    generate_unique_words,
    collect_row_counts,
    words_of,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(corpus, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, corpus)):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text


def assert_spans_match_sources(result, corpus):
    for row in result.collect():
        for start, length, source_id, source_start in row.spans:
            source_words = words_of(corpus[source_id])[
                source_start : source_start + length
            ]
            assert source_id < row.doc_id
            assert words_of(corpus[row.doc_id])[start : start + length] == source_words


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(queries.repeated_passage_removal, spark, sample_dir)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefghijkl"), (4, "abcdE"), (9, "ab")]
)
def test_ngram_graphs_with_branches_and_cycles_match_brute_force(
    as_if_large, window, alphabet
):
    rng = random.Random(window)
    corpus = [" ".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(60)]
    corpus += [
        *EDGE_CASE_TEXTS,
        "z " * 12,
        "z\n" * 30,
        "x y " * 9,
        "y\tx " * 20,
        *corpus[:5],
    ]
    result = remove_repeated_passages(
        make_documents(as_if_large, enumerate(corpus)), window
    )
    assert collect_row_counts(result, *COLUMNS) == Counter(
        reference_substring_dedup(corpus, window)
    )
    assert_spans_match_sources(result, corpus)


def test_removes_only_cross_document_repeats_of_at_least_fifty_words(spark):
    passage = generate_unique_words(0, 120)
    internal_repeat = generate_unique_words(1, 60)
    corpus = [
        generate_unique_words(2, 30) + passage + internal_repeat + internal_repeat,
        passage[:49] + generate_unique_words(3, 10),
        generate_unique_words(4, 10) + passage[70:],
        replace_words(passage, 50),
        [word.upper() for word in passage],
    ]
    result = remove_repeated_passages(
        make_documents(spark, enumerate(map(" ".join, corpus)))
    )
    assert dict(result.select("doc_id", "n_removed").collect()) == {
        0: 0,
        1: 0,
        2: 50,
        3: 119,
        4: 0,
    }


def test_long_duplicate_passage_merges_into_one_span(spark):
    long_text = " ".join(generate_unique_words(0, 150_000))
    result = remove_repeated_passages(
        make_documents(spark, [(1, f"a b {long_text}"), (2, f"c {long_text} d")])
    )
    duplicate = result.filter("doc_id = 2").first()
    assert ([tuple(span) for span in duplicate.spans], duplicate.text) == (
        [(1, 150_000, 1, 2)],
        "c d",
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        texts.EncodedWords, "hashes", lambda words: np.ones(len(words.codes), np.uint64)
    )
    corpus = ["a b c", "d e f", "a b c"]
    result = remove_repeated_passages(
        make_documents(spark, enumerate(corpus)), window=3
    )
    assert collect_row_counts(result, *COLUMNS) == Counter(
        reference_substring_dedup(corpus, 3)
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x b c d"),
        (2, "x b c d"),
        (2, "q r s t"),
        (2, "q"),
    ]
    result = remove_repeated_passages(
        make_documents(spark, [*rows, (None, "a b  c")]), window=3
    )
    assert collect_row_counts(result, *COLUMNS) == {
        (1, 4, 0, "a b c d"): 2,
        (2, 4, 3, "x"): 2,
        (2, 4, 0, "q r s t"): 1,
        (2, 1, 0, "q"): 1,
        (None, 3, 0, "a b c"): 1,
    }
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
