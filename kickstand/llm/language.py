"""Language identification for documents and for word spans within code-switched text."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    least,
    lit,
    regexp_extract_all,
    struct,
)

from kickstand.llm import texts as T
from kickstand.llm.crf import LinearChainCRF
from kickstand.operators.frames import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LEXICON_SIZE = 300
# A passage has up to 100 characters and ends at a word boundary, unless one word exceeds the limit.
_PASSAGE_PATTERN = r"(?s)\S.{0,99}(?=\s|\z)|\S{100}"
_TRAINING_STEPS = 120
_TEXTS_PER_STEP = 32
_PASSAGES_PER_TEXT = 6

_PREDICTION_SCHEMA = (
    "lang string, score double, confidence double, "
    "stretches array<struct<lang:string, start:int, end:int>>"
)


class LanguageModel(NamedTuple):
    languages: list[str]
    field: LinearChainCRF


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 1000,
    passages_per_language: int = 5000,
) -> LanguageModel:
    """Train a word-level language tagger, reading only the `text` and `lang` columns.

    Training uses a bounded sample: about `documents_per_language` distinct texts per language are
    split into passages, and the total number of passages is capped at `passages_per_language` times
    the number of languages. Passages in different languages are concatenated into synthetic
    code-switched texts, where each word inherits its source document's label. Sampling is
    hash-based, so it does not depend on row order, partitioning or duplicate rows.

    Rows with a null language or no letters are ignored. If none remain, the model predicts `und`.
    """
    passages = _sample_passages(
        labelled_docs, documents_per_language, passages_per_language
    )
    if not len(passages):
        return LanguageModel([UNDETERMINED], LinearChainCRF([[]]))
    languages = sorted(set(passages["lang"].to_pylist()))
    labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()
    words, _ = _extract_alphabetic_words(passages["passage"].combine_chunks())
    word_labels = labels[T.parent_indices(words.bounds)]
    lexicons = [
        _most_frequent_words(words, word_labels == label)
        for label in range(len(languages))
    ]
    crf = LinearChainCRF(lexicons)
    crf.fit(_generate_code_switched_batches(words, labels))
    return LanguageModel(languages, crf)


def detect_language(text: Column | str, model: LanguageModel) -> Column:
    """Detect the languages in the full text and return a struct column with these fields:

    - `lang`: the language with the highest expected share of words, with ties broken
      alphabetically; `und` if the text is null or has no letters.
    - `score`: that share, or 0 for `und`.
    - `confidence`: the mean probability of each word's most likely language. Unlike `score`, it
      stays high for text that switches between known languages.
    - `stretches`: spans of words with the same most likely `lang`, from `start` (inclusive) to
      `end` (exclusive). Words are split on ASCII whitespace and indexed from 0; words without
      letters are not labelled.
    """
    slice_bytes = 4 * T.SLICE_BYTES // max(len(model.languages), 4)
    return T.sliced_udf(
        partial(_predict_languages, model=model), _PREDICTION_SCHEMA, slice_bytes
    )(T.sanitize_text(text))


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.7
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose language confidence is at least `min_confidence`.

    Null texts and texts without letters are dropped. Code-switching between known languages is
    allowed. Each row is evaluated only on its own full text, so null ids, duplicate rows and the
    names of other columns do not affect the result.
    """
    scored_docs = docs.select(
        struct("*").alias("row"), detect_language("text", model).alias("verdict")
    )
    is_known_language = col("verdict.lang") != UNDETERMINED
    return scored_docs.filter(
        is_known_language & (col("verdict.confidence") >= min_confidence)
    ).select("row.*")


def _sample_passages(
    labelled_docs: DataFrame, documents_per_language: int, passages_per_language: int
) -> pa.Table:
    texts = labelled_docs.select("lang", T.sanitize_text().alias("text"))
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_by_language = texts.groupBy("lang").agg(approx_count_distinct("text"))
    count_rows = counts_by_language.limit(MAX_LANGUAGES + 1).collect()
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    broadcast_counts = broadcast(
        create_literal_df(
            labelled_docs.sparkSession, count_rows, "lang string, texts long"
        )
    )
    sampled_texts = texts.join(broadcast_counts, "lang").filter(
        T.uniform("text") * col("texts") < documents_per_language
    )
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "passage"
    )
    # Passages from low-resource languages tend to sort first, so the limit does not exclude them.
    sort_key = T.uniform("passage") * least("texts", lit(documents_per_language))
    return (
        sampled_texts.select("lang", "texts", passage)
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
        .orderBy(sort_key, "lang", "passage")
        .limit(passages_per_language * len(count_rows))
        .toArrow()
    )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[T.EncodedWords, np.ndarray]:
    """Return the words containing a letter, along with their original positions in each text.

    Words are lower-cased and stripped of non-letter characters.
    """
    words = T.split_words(texts)
    normalized = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    normalized = pc.replace_with_mask(
        normalized, has_non_alpha, stripped
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    nonempty_indices = np.flatnonzero(
        pc.binary_length(normalized.dictionary).to_numpy()[codes]
    )
    bounds = np.searchsorted(nonempty_indices, words.bounds)
    positions = nonempty_indices - np.repeat(words.bounds[:-1], np.diff(bounds))
    return T.EncodedWords(
        normalized.dictionary, codes[nonempty_indices], bounds
    ), positions.astype(np.int32)


def _most_frequent_words(words: T.EncodedWords, mask: np.ndarray) -> list[str]:
    counts = np.bincount(words.codes[mask])
    top_codes = np.argsort(-counts, kind="stable")[:_LEXICON_SIZE]
    return words.vocabulary.take(top_codes[counts[top_codes] > 1]).to_pylist()


def _generate_code_switched_batches(
    passages: T.EncodedWords, labels: np.ndarray
) -> Iterator[tuple[T.EncodedWords, np.ndarray]]:
    """Yield batches of texts built by concatenating random passages, with per-word labels."""
    rng = np.random.default_rng(0)
    sample_weights = np.bincount(labels)[labels] ** -0.5
    for _ in range(_TRAINING_STEPS):
        sampled_indices = rng.choice(
            len(labels),
            _TEXTS_PER_STEP * _PASSAGES_PER_TEXT,
            p=sample_weights / sample_weights.sum(),
        )
        sizes = np.diff(passages.bounds)[sampled_indices]
        sampled_codes = passages.codes[
            T.concat_ranges(passages.bounds[sampled_indices], sizes)
        ]
        unique_codes, codes = np.unique(sampled_codes, return_inverse=True)
        bounds = T.sizes_to_bounds(sizes)[::_PASSAGES_PER_TEXT]
        texts = T.EncodedWords(passages.vocabulary.take(unique_codes), codes, bounds)
        yield texts, np.repeat(labels[sampled_indices], sizes)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    words, positions = _extract_alphabetic_words(texts)
    marginals = model.field.marginals(words)
    text_ids = T.parent_indices(words.bounds)
    word_counts = np.diff(words.bounds)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(text_ids, values, len(texts)) / np.maximum(word_counts, 1)
        ).round(6)

    label_names = pa.array([*model.languages, UNDETERMINED])
    shares = np.array([mean_per_text(probabilities) for probabilities in marginals])
    langs = label_names.take(
        np.where(word_counts > 0, shares.argmax(axis=0), len(model.languages))
    )
    is_known_language = pc.not_equal(langs, UNDETERMINED).to_numpy(zero_copy_only=False)

    labels = marginals.argmax(axis=0)
    span_starts = np.flatnonzero(T.is_run_start(labels) | T.is_run_start(text_ids))
    span_ends = np.append(span_starts, len(labels))[1:] - 1
    spans = T.to_struct_array(
        lang=label_names.take(labels[span_starts]),
        start=positions[span_starts],
        end=positions[span_ends] + 1,
    )
    return T.to_struct_array(
        lang=langs,
        score=shares.max(axis=0) * is_known_language,
        confidence=mean_per_text(marginals.max(axis=0)) * is_known_language,
        stretches=T.to_list_array(spans, np.searchsorted(span_starts, words.bounds)),
    )
