import random
from collections import Counter

import pytest

from kickstand.llm import queries
from kickstand.llm.lines import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    make_documents,
    get_physical_plan,
    generate_unique_words,
)


def reference_line_dedup(texts, min_run):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        nonblank_lines = [(i, line.strip(" \t\v\f\r")) for i, line in enumerate(lines)]
        nonblank_lines = [line for line in nonblank_lines if line[1]]
        removed = set()
        for start in range(len(nonblank_lines) - min_run + 1):
            line_numbers, run = zip(*nonblank_lines[start : start + min_run])
            removed |= set(line_numbers) if run in seen else set()
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, len(lines), tuple(sorted(removed)), deduped_text


def run_line_dedup(docs, min_run=3):
    rows = remove_repeated_lines(docs, min_run).collect()
    return Counter(
        (row.doc_id, row.n_lines, tuple(row.removed), row.text) for row in rows
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    assert_matches_reference_sql(queries.repeated_line_removal, spark, sample_dir)
    assert "Python" not in get_physical_plan(
        queries.repeated_line_removal(spark, sample_dir)
    )


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_finds_all_repeated_runs(as_if_large, min_run):
    rng = random.Random(min_run)
    lines = ["a", "a\r", " b", "c", "d", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    texts += [*EDGE_CASE_TEXTS, "z\n" * 9]
    expected = Counter(reference_line_dedup(texts, min_run))
    assert (
        run_line_dedup(make_documents(as_if_large, enumerate(texts)), min_run)
        == expected
    )


def test_removes_one_and_two_line_duplicates_regardless_of_length(spark):
    texts = [
        "Menu\nfirst of two\nsecond",
        "own\nfirst of two\nsecond",
        "Menu",
        "x\n\n Menu\n\nx",
    ]
    rows = (
        remove_repeated_lines(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [texts[0], "own", "", "x\n\n"]


def test_query_keeps_each_distinct_line_exactly_once(spark, sample_dir, sample_texts):
    def count_lines(texts):
        lines = (
            line.strip(" \t\v\f\r")
            for text in texts
            for line in (text or "").split("\n")
        )
        return Counter(filter(None, lines))

    remaining_counts = count_lines(
        row.text for row in queries.repeated_line_removal(spark, sample_dir).collect()
    )
    assert remaining_counts == dict.fromkeys(count_lines(sample_texts.values()), 1)


def test_removes_duplicate_lines_at_end_of_long_text(spark):
    lines = generate_unique_words(1, 100_000)
    texts = ["\n".join(lines[-4:]), "\n".join(lines)]
    assert run_line_dedup(make_documents(spark, enumerate(texts))) == Counter(
        reference_line_dedup(texts, 3)
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    run = "a\nb\nc"
    rows = [(1, run), (1, run), (2, run), (2, run), (2, "x\ny\nz"), (None, run)]
    assert run_line_dedup(make_documents(spark, rows)) == {
        (1, 3, (), run): 2,
        (2, 3, (0, 1, 2), ""): 2,
        (2, 3, (), "x\ny\nz"): 1,
        (None, 3, (), run): 1,
    }
    assert not run_line_dedup(make_documents(spark, []))
