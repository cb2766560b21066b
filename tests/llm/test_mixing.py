import random
from collections import Counter

import numpy as np
import pytest

from kickstand.llm import mixing, queries
from kickstand.llm.corpus import DEFAULT_MIX_TARGETS, read_domain_labels
from kickstand.llm.domains import extract_tokens, train_domain_classifier
from kickstand.llm.mixing import MixTargets, resample_documents, compute_mixing_rates
from kickstand.operators.frames import create_literal_df
from tests.llm.corpora import make_documents, get_physical_plan, collect_row_counts

SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, domain string"
TOPICS = {"code": "def return import class", "news": "city mayor said today"}


def get_topic(doc_id):
    return "code" if doc_id % 5 == 0 else "news"


@pytest.fixture(scope="module")
def docs(spark):
    """Build a skewed corpus: 20% of the documents are code, and over half share one source."""
    rng = random.Random(8)

    def generate_text(doc_id):
        words = f"{TOPICS[get_topic(doc_id)]} a the of in to".split()
        return " ".join(rng.choices(words, k=rng.randrange(1, 40)))

    sources = ["hot"] * 4 + ["small", "other", None]
    return make_documents(
        spark, [(n, generate_text(n), rng.choice(sources)) for n in range(2000)], SCHEMA
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(n, get_topic(n)) for n in range(300)] + [
        (None, "code"),
        (1, None),
        (-1, "ghost"),
    ]
    return train_domain_classifier(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    )


def compute_expected_shares(rates):
    """Return the expected token count per domain and per source, as fractions of the corpus."""
    rows = rates.collect()
    tokens = np.array([row.n_tokens for row in rows])
    expected = tokens * [row.rate for row in rows] / tokens.sum()
    source_shares = Counter()
    for row, share in zip(rows, expected):
        source_shares[row.source] += share
    return list(expected @ np.array([row.posterior for row in rows])), source_shares


def test_expected_shares_match_targets(docs, classifier):
    targets = MixTargets(
        {"code": 1, "news": 1}, {"hot": 1, "small": 2, None: 1}, budget=0.5
    )
    rates = compute_mixing_rates(docs, classifier, targets)
    domain_shares, source_shares = compute_expected_shares(rates)
    assert classifier.domains == ["code", "news"]
    assert domain_shares == pytest.approx([0.25, 0.25], abs=1e-3)
    actual = [
        source_shares["hot"],
        source_shares["small"],
        source_shares["other"] + source_shares[None],
    ]
    assert actual == pytest.approx([0.125, 0.25, 0.125], abs=1e-3)
    assert rates.where("rate < 0 OR rate > 4 OR abs(copies - rate) >= 1").isEmpty()

    resampled = resample_documents(docs, classifier, targets)
    assert resampled.columns == docs.columns and "Exchange" not in get_physical_plan(
        resampled
    )
    copies = {(row.doc_id,): row.copies for row in rates.collect() if row.copies}
    assert collect_row_counts(resampled, "doc_id") == copies
    sampled_tokens = Counter()
    for row in resampled.collect():
        sampled_tokens[get_topic(row.doc_id)] += len(row.text.split())
    assert sampled_tokens["code"] / sampled_tokens.total() == pytest.approx(
        0.5, abs=0.05
    )


@pytest.mark.parametrize(
    "sizes", [[5] * 1000, [1, 9] * 5000], ids=["equal", "all tiny"]
)
def test_high_cardinality_sources_get_individual_targets(spark, sizes):
    docs = make_documents(
        spark, [(n, "a " * size, f"s{n}") for n, size in enumerate(sizes)], SCHEMA
    )
    classifier = train_domain_classifier(
        docs, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    rates = (
        compute_mixing_rates(docs, classifier, DEFAULT_MIX_TARGETS)
        .orderBy("doc_id")
        .toPandas()
        .rate
    )
    expected = np.sqrt(sizes) / np.sqrt(sizes).sum() * sum(sizes) / sizes
    assert np.abs(rates / expected - 1).max() < 5e-3


def test_source_and_domain_targets_are_met_jointly_with_many_sources(docs, classifier):
    many_source_docs = docs.selectExpr(
        "doc_id", "text", "string(doc_id % 301) AS source"
    )
    rates = compute_mixing_rates(
        many_source_docs, classifier, MixTargets({"code": 2, "news": 3})
    )
    domain_shares, source_shares = compute_expected_shares(rates)
    weights = rates.toPandas().groupby("source").n_tokens.sum() ** 0.5
    assert domain_shares == pytest.approx([0.4, 0.6], abs=1e-3)
    assert (
        weights / weights.sum() - [source_shares[name] for name in weights.index]
    ).abs().sum() < 2e-3


def test_rates_are_independent_of_source_lookup_strategy(
    as_if_large, classifier, monkeypatch
):
    sources = ["hot", "hot", "hot", "", "small", None]
    rows = [(n, TOPICS[get_topic(n)], sources[n % 6]) for n in range(90)] + [
        (90, None, "silent")
    ]
    docs = make_documents(as_if_large, rows, SCHEMA)
    targets = MixTargets({"code": 1, "news": 2})
    inlined_rates = collect_row_counts(
        compute_mixing_rates(docs, classifier, targets), "doc_id", "rate"
    )
    monkeypatch.setattr(mixing, "_INLINED_SOURCES", 0)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_row_counts(
            compute_mixing_rates(docs, classifier, targets), "doc_id", "rate"
        )
        == inlined_rates
    )


def test_infeasible_targets_push_rates_to_bounds(docs, classifier):
    rates = compute_mixing_rates(
        docs, classifier, MixTargets({"code": 1}, max_rate=2, source_exponent=1)
    )
    rows = rates.where("n_tokens > 20").collect()
    assert {row.rate for row in rows if get_topic(row.doc_id) == "code"} == {2}
    assert max(row.rate for row in rows if get_topic(row.doc_id) == "news") < 0.05


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    labels = read_domain_labels(spark, sample_dir)
    classifier = train_domain_classifier(sample_docs, labels.where("doc_id % 4 > 0"))
    held_out = sample_docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = classifier.with_posterior(
        held_out.select("domain", extract_tokens("text").alias("tokens"))
    ).collect()
    is_correct = [
        classifier.domains[np.argmax(row.posterior)] == row.domain for row in rows
    ]
    assert np.mean(is_correct) > 0.85 > np.mean([row.domain == "prose" for row in rows])


def test_query_meets_default_mix_targets(spark, sample_dir, sample_texts):
    rates = queries.source_mix(spark, sample_dir).toPandas()
    assert sorted(rates.doc_id) == sorted(sample_texts)
    expected = rates.n_tokens * rates.rate / rates.n_tokens.sum()
    for domain, share in DEFAULT_MIX_TARGETS.domains.items():
        assert (expected * rates[f"p_{domain}"]).sum() == pytest.approx(share, abs=1e-3)


@pytest.mark.parametrize("labels", [[], [(1, "news")]])
def test_resampling_handles_edge_case_rows_with_few_or_no_labels(spark, labels):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c, d!", None),
        (2, None, "y"),
        (3, "", None),
    ]
    docs = make_documents(spark, rows, SCHEMA)
    classifier = train_domain_classifier(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_row_counts(
        resample_documents(docs, classifier, DEFAULT_MIX_TARGETS),
        "doc_id",
        "text",
        "source",
    ) == Counter(rows)
    assert (
        resample_documents(docs.limit(0), classifier, DEFAULT_MIX_TARGETS).count() == 0
    )


def test_long_text_is_not_truncated(spark, classifier):
    docs = make_documents(spark, [(1, "the " * 500_000 + TOPICS["code"], "x")], SCHEMA)
    row = compute_mixing_rates(docs, classifier, MixTargets({})).first()
    assert (row.n_tokens, row.rate) == (500_004, 1) and row.posterior[0] > 0.9
