import pytest

import corpus_pipeline
from kickstand.llm.corpus import read_domain_labels
from kickstand.llm.steps import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    find_connected_components,
    lower_ascii,
    collect_row_counts,
)
from tests.llm.test_minhash import shingles_of, find_similar_pairs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, sample_dir, sample_docs):
    """Return the pipeline input (sample and edge-case rows) and each stage's output, by name."""
    rows = [tuple(row) for row in sample_docs.filter("doc_id < 400").collect()]
    rows += [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, *rows[1][1:]),
        (2000, rows[2][1] * 2000, "en", "src2", 0),
    ]
    results = {"input": make_documents(spark, rows, SCHEMA)}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(
            stage(spark, list(results.values())[-1], sample_dir)
        )
    return results


def collect_texts_by_id(docs):
    return dict(
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


def test_non_final_stages_preserve_schema_and_return_subset_of_input(stages):
    *dfs, _ = stages.values()
    for input_df, output_df in zip(dfs, dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert set(collect_row_counts(output_df)) < set(collect_row_counts(input_df))


def test_language_id_drops_texts_without_letters_and_keeps_prose(
    spark, sample_dir, stages
):
    dropped_ids = set(collect_texts_by_id(stages["input"])) - set(
        collect_texts_by_id(stages["language_id"])
    )
    prose_labels = read_domain_labels(spark, sample_dir).filter("domain = 'prose'")
    assert {1000, 1001, 1002, 1003, 1007} <= dropped_ids
    assert not dropped_ids & {row.doc_id for row in prose_labels.collect()}


def test_exact_dedup_keeps_one_row_with_min_id_per_text(stages):
    docs_descending = reversed(collect_texts_by_id(stages["language_id"]).items())
    min_id_by_text = {lower_ascii(text): doc_id for doc_id, text in docs_descending}
    assert collect_row_counts(stages["exact_dedup"], "doc_id") == {
        (i,): 1 for i in [*min_id_by_text.values(), None]
    }


def test_near_dedup_keeps_one_document_per_component(stages):
    ids, texts = zip(*collect_texts_by_id(stages["exact_dedup"]).items())
    components = find_connected_components(
        range(len(ids)), find_similar_pairs(list(map(shingles_of, texts)), 80)
    )
    assert set(collect_texts_by_id(stages["near_dedup"])) == {
        ids[i] for i in components.values()
    }


def test_every_resampled_row_is_tokenized(stages):
    assert collect_row_counts(stages["sentencepiece"], "doc_id") == collect_row_counts(
        stages["source_mixing"], "doc_id"
    )
    assert stages["sentencepiece"].filter("NOT round_trip OR n_pieces = 0").isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = make_documents(spark, [], "doc_id long, quality int, toxic int")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "piece_ids", "n_pieces", "round_trip"]
        and result.isEmpty()
    )
