"""Pipeline that turns raw documents into the token ids of a training mix.

Every stage takes the Spark session, the previous stage's output, and the data directory. All
stages but the last preserve their input columns, regardless of name. Empty input produces empty
output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm import pieces
from kickstand.llm.corpus import DEFAULT_MIX_TARGETS, read_documents, read_domain_labels
from kickstand.llm.domains import train_domain_classifier
from kickstand.llm.exact import drop_exact_duplicates
from kickstand.llm.language import filter_by_language_confidence, train_language_model
from kickstand.llm.minhash import drop_near_duplicates
from kickstand.llm.mixing import resample_documents
from kickstand.llm.steps import materialize
from kickstand.scratch import keeping_last_step
from kickstand.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a corpus language.

    The model is trained on the rows that have a `lang` and applied to all rows.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case and keeping one row with the smallest id per group.

    Null text is treated as empty. Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked when their five-word shingles are at least 80% similar. Texts without
    words and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that sources and the domains in `labels` reach their target proportions.

    Rows with a null source are treated as a separate source.
    """
    return resample_documents(
        docs,
        train_domain_classifier(docs, read_domain_labels(spark, sf_dir)),
        DEFAULT_MIX_TARGETS,
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ids (none for null text) and verify that they decode."""
    return pieces.tokenize(docs, pieces.load_model())


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with keeping_last_step(spark):
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels as Parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
