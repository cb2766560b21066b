"""A document classifier that predicts a probability for each domain in a labelled table."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
)

from kickstand.llm.steps import materialize
from kickstand.llm.texts import uniform, sanitize_text

_VOCABULARY_SIZE, _LONGEST_TERM = 10_000, 40


def extract_tokens(text: Column | str) -> Column:
    """Tokenize lower-cased text into alphanumeric runs and other single non-space characters."""
    return regexp_extract_all(lower(sanitize_text(text)), lit(r"[\p{L}\p{N}]++|\S"), 0)


class DomainClassifier(NamedTuple):
    """A trained domain classifier. Falls back to `priors` for all documents if `model` is None."""

    domains: list[str]
    priors: list[float]
    model: PipelineModel | None

    def with_posterior(self, df: DataFrame) -> DataFrame:
        """Add a `posterior` column with one probability per domain. Requires a `tokens` column."""
        if self.model is None:
            return df.withColumn("posterior", lit(self.priors).cast("array<double>"))
        posterior = vector_to_array(col("probability")).alias("posterior")
        return self.model.transform(df).select(*df.columns, posterior)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 5000
) -> DomainClassifier:
    """Fit an L1-regularized softmax regression on binary token features of labelled documents.

    `labels` has columns `doc_id` and `domain`. At most `max_labelled` distinct label rows are
    sampled by hash. Rows with a null or no matching document are ignored, and a document with two
    labels counts for both. If no labels remain, there are no domains and posteriors are empty.
    """
    valid_labels = labels.select("doc_id", "domain").dropna().distinct()
    sampled_labels = valid_labels.orderBy(uniform("doc_id"), "doc_id", "domain").limit(
        max_labelled
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    # Training scans the examples many times, so coalesce them into a few files.
    examples = materialize(
        examples.select(
            "domain", array_distinct(extract_tokens("text")).alias("tokens")
        ).coalesce(8)
    )
    counts = dict(examples.groupBy("domain").count().collect())
    domains = sorted(counts)
    priors = [counts[domain] / sum(counts.values()) for domain in domains]
    vocabulary = _select_vocabulary(examples) if len(domains) > 1 else []
    if not vocabulary:
        return DomainClassifier(domains, priors, None)

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    )
    label = array_position(lit(domains), col("domain")) - 1
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, elasticNetParam=1.0, maxIter=25
    ).fit(vectorizer.transform(examples.withColumn("label", label)))
    return DomainClassifier(domains, priors, PipelineModel([vectorizer, regression]))


def _select_vocabulary(examples: DataFrame) -> list[str]:
    terms = examples.select(explode("tokens").alias("term"))
    term_counts = terms.filter(length("term") <= _LONGEST_TERM).groupBy("term").count()
    top_terms = (
        term_counts.filter("count > 1")
        .orderBy(desc("count"), "term")
        .limit(_VOCABULARY_SIZE)
    )
    return [row.term for row in top_terms.collect()]
