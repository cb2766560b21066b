"""Run the corpus operators with production parameters on a data directory's `documents` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from kickstand.llm import personal_data, pieces, secret_scan
from kickstand.llm.anchors import Rule
from kickstand.llm.corpus import DEFAULT_MIX_TARGETS, read_documents, read_domain_labels
from kickstand.llm.domains import train_domain_classifier
from kickstand.llm.exact import find_exact_duplicates
from kickstand.llm.language import detect_language, train_language_model
from kickstand.llm.lines import remove_repeated_lines
from kickstand.llm.minhash import find_near_duplicates
from kickstand.llm.mixing import compute_mixing_rates
from kickstand.llm.substrings import remove_repeated_passages


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, cards and phone numbers per document, and list all spans."""
    spans_df = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(spans_df, personal_data.BASE_RULES)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secret assignments, access keys and long hex strings per document, and list all spans."""
    spans_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _build_span_report(spans_df, secret_scan.BASE_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    return docs.select(
        "doc_id", detect_language("text", model).alias("verdict")
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.confidence",
        _format_spans(col("verdict.stretches"), "lang").alias("stretches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in the production mix."""
    docs = read_documents(spark, data_dir)
    classifier = train_domain_classifier(docs, read_domain_labels(spark, data_dir))
    posterior_by_domain = {
        domain: col("posterior")[i] for i, domain in enumerate(classifier.domains)
    }
    posterior_cols = [
        F.round(posterior_by_domain.get(domain, lit(0.0)), 6).alias(f"p_{domain}")
        for domain in DEFAULT_MIX_TARGETS.domains
    ]
    rates_df = compute_mixing_rates(docs, classifier, DEFAULT_MIX_TARGETS)
    return rates_df.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir), percent=85)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document; return word counts and a text hash."""
    cleaned_df = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text, marking the largest id in each group as the one to keep."""
    groups_df = find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return groups_df.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.tokenize(read_documents(spark, data_dir), pieces.load_model())


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-blank lines across the corpus, keeping the first occurrence."""
    cleaned_df = remove_repeated_lines(read_documents(spark, data_dir))
    n_removed = size("removed").cast("long").alias("n_removed")
    return cleaned_df.select("doc_id", "n_lines", n_removed, "text")


def _build_span_report(spans_df: DataFrame, base_rules: Sequence[Rule]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in base_rules]
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
