"""Compute sampling rates that match a corpus to target source and domain proportions.

Each document has exactly one source and is soft-assigned to domains by the classifier's posterior.
Its rate is its expected number of copies in the mix. The rates solve a least-squares problem: the
expected token count of every domain and source should match its target.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    try_divide,
    when,
)

from kickstand.llm.domains import DomainClassifier, extract_tokens
from kickstand.llm.steps import (
    MAX_BROADCAST_BYTES,
    materialize,
    materialize_with_metrics,
    aggregate_groups,
)
from kickstand.llm.texts import uniform
from kickstand.operators.frames import create_literal_df
from kickstand.scratch import keeping_last_step

# Regularization to avoid fitting differences between domains the classifier cannot distinguish.
_DAMPING = 0.02

# Up to this many sources are inlined as a literal lookup to avoid a join. The rates are unaffected.
_INLINED_SOURCES = 64
_BYTES_PER_SOURCE = 96


@dataclass(frozen=True)
class MixTargets:
    """Target composition of a mix. Weights are normalized over the domains or sources present.

    - `domains`: weight per domain; unlisted domains get zero weight.
    - `sources`: weight per source; the None key covers the null source and all unlisted sources. By
      default, each source (including null) is weighted by its token count ** `source_exponent`.
    - `budget`: token count of the mix as a multiple of the corpus token count.
    - `max_rate`: upper bound on a document's expected number of copies.
    - `tolerance`: allowed error in the token count of any domain or any set of sources, as a
      fraction of the corpus.

    If no weighted domain (or source) is present, domains (or sources) keep their original
    proportions.
    """

    domains: Mapping[str, float]
    sources: Mapping[str | None, float] | None = None
    source_exponent: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 5e-4
    max_steps: int = 40

    def __post_init__(self) -> None:
        weights = [*self.domains.values(), *(self.sources or {}).values()]
        if min([*weights, self.budget, self.max_rate]) < 0:
            raise ValueError(
                "weights, the budget and the greatest rate must not be negative"
            )


def compute_mixing_rates(
    docs: DataFrame, classifier: DomainClassifier, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens`, `posterior`, `rate` and `copies` for each input row.

    `docs` must have a `source` column. `posterior` is ordered like the classifier's domains.
    `copies` is the rate stochastically rounded using a hash of the id, text and `seed`, so its
    expected value equals the rate. Infeasible targets are approximated as closely as possible.

    A null text has no tokens: it gets a rate but does not affect any total. A null source is
    treated as unlisted. Rows with a null id are processed normally. Duplicate rows are each counted
    and get the same result.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    rates_df = _with_rates_and_copies(docs, struct("doc_id"), classifier, targets, seed)
    return rates_df.select(
        "row.doc_id", "source", "n_tokens", "posterior", "rate", "copies"
    )


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by its `copies` from `compute_mixing_rates`.

    Texts are shuffled only if there are too many sources to broadcast.
    """
    rates_df = _with_rates_and_copies(docs, struct("*"), classifier, targets, seed)
    return rates_df.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _with_rates_and_copies(
    docs: DataFrame,
    passthrough: Column,
    classifier: DomainClassifier,
    targets: MixTargets,
    seed: int,
) -> DataFrame:
    tokenized_df = docs.select(
        passthrough.alias("row"),
        col("source").cast("string"),
        uniform(lit(seed), "doc_id", "text").alias("draw"),
        extract_tokens("text").alias("tokens"),
    )
    scored_df = classifier.with_posterior(tokenized_df)
    scored_df = scored_df.withColumn("n_tokens", F.size("tokens").cast("long")).drop(
        "tokens"
    )
    # The optimizer reads only the narrow columns of this table.
    scored_df = materialize(_with_target_key(scored_df, targets))
    rates_df = _RateOptimizer(scored_df, classifier.domains, targets).rated()
    return rates_df.withColumn("copies", floor(col("rate") + col("draw")).cast("int"))


def _with_target_key(rows: DataFrame, targets: MixTargets) -> DataFrame:
    """Add `slot`, a non-null join key for the source's target, and its `weight` if configured."""
    target_key = coalesce(concat(lit("="), make_valid_utf8("source")), lit(""))
    if targets.sources is None:
        return rows.withColumn("slot", target_key)
    weights = [(source, float(weight)) for source, weight in targets.sources.items()]
    weights_df = create_literal_df(
        rows.sparkSession, weights, "source string, weight double"
    )
    return rows.join(broadcast(weights_df), "source", "left").withColumns(
        {
            "slot": when(isnotnull("weight"), target_key).otherwise(""),
            "weight": coalesce("weight", lit(float(targets.sources.get(None, 0)))),
        }
    )


class _OptimizerState(NamedTuple):
    """The rates at one iteration and their errors against the targets, in tokens.

    `sources` holds each source's `error` and `pulls` (one gradient term per step, read by `rate`).
    `residual` is the per-domain error that would remain after correcting the source errors.
    """

    sources: DataFrame
    steps: int
    rate: Column
    residual: np.ndarray
    loss: float
    worst: float


class _RateOptimizer:
    """Fit per-document sampling rates by projected gradient descent.

    A document's gradient is its source's gradient term plus the dot product of its posterior and
    the domain gradients. The rates are therefore a column expression that grows by one clipped
    update per step, and each step costs one aggregation into a table with one row per source.

    Errors are weighted by the inverse of the domain and source overlap matrix, so a step size of 1
    never overshoots. Sources are disjoint, so they are eliminated row by row, and only a
    domains-by-domains system (the Schur complement) is solved on the driver.
    """

    def __init__(self, scored: DataFrame, domains: list[str], targets: MixTargets):
        self.scored = scored
        self.targets = targets
        n_domains = len(domains)
        self.posterior = _array_elements("posterior", n_domains)
        self.crossed = _array_elements("crossed", n_domains)
        tokens = F.sum("n_tokens").cast("double")
        weight = (
            tokens**targets.source_exponent
            if targets.sources is None
            else F.max("weight")
        )
        self.sources = aggregate_groups(
            scored,
            "slot",
            tokens=tokens,
            weight=when(tokens > 0, weight).otherwise(0.0),
            crossed=_token_weighted_sums(self.posterior),
            squares=_token_weighted_sums(
                [left * right for left, right in product(self.posterior, repeat=2)]
            ),
        )
        overlap_exprs = [
            col("squares")[i] - _normalize_by_source(left * right)
            for i, (left, right) in enumerate(product(self.crossed, repeat=2))
        ]
        sum_cols = [
            "tokens",
            "weight",
            octet_length("slot"),
            *self.crossed,
            *overlap_exprs,
        ]
        sums = [
            total or 0.0
            for total in self.sources.table.agg(*map(F.sum, sum_cols)).first()
        ]
        self.tokens, total_weight, self.name_bytes = sums[:3]
        self.natural, overlap = np.split(np.array(sums[3:]), [n_domains])
        overlap = overlap.reshape(n_domains, n_domains) + _DAMPING * np.diag(
            self.natural
        )
        self.metric = np.linalg.pinv(overlap, hermitian=True)

        domain_weights = np.where(
            self.natural > 0, [targets.domains.get(name, 0) for name in domains], 0
        )
        domain_tokens = (
            domain_weights * (self.tokens / domain_weights.sum())
            if domain_weights.any()
            else self.natural
        )
        source_tokens = (
            col("weight") * (self.tokens / total_weight)
            if total_weight
            else col("tokens")
        )
        self.domain_goal = domain_tokens * targets.budget
        self.source_goal = source_tokens * targets.budget

    def rated(self) -> DataFrame:
        """Run the optimizer and return the scored rows with a `rate` column."""
        with keeping_last_step(self.scored.sparkSession):
            state = self._descend()
            gradients_df = materialize(state.sources.select("slot", "pulls"))
        return self._with_pulls(gradients_df, state.steps).withColumn(
            "rate", F.round(state.rate, 6)
        )

    def _descend(self) -> _OptimizerState:
        state, step_size = self._start(), 1.0
        for _ in range(self.targets.max_steps):
            if state.worst <= self.targets.tolerance * self.tokens:
                break
            candidate, rate_delta_sq, error_delta_sq = self._step(state, step_size)
            improvement = 1 - candidate.loss / state.loss
            if improvement < 1e-4 and step_size == 1:
                break
            if improvement < 1e-4:
                step_size = max(step_size / 4, 1.0)
                continue
            # Barzilai-Borwein step size: the inverse of the curvature along the last step.
            error_delta_sq += self._loss(candidate.residual - state.residual)
            state = candidate
            step_size = float(np.clip(rate_delta_sq / error_delta_sq, 1, 100))
        return state

    def _start(self) -> _OptimizerState:
        initial_rate = float(min(self.targets.budget, self.targets.max_rate))
        sources_df = self.sources.table.select(
            "slot",
            "tokens",
            "crossed",
            self.source_goal.alias("goal"),
            _array_literal([], "double").alias("pulls"),
            transform("crossed", lambda tokens: tokens * initial_rate).alias(
                "expected"
            ),
            (col("tokens") * initial_rate - self.source_goal).alias("error"),
        )
        return self._measure(sources_df, 0, lit(initial_rate))[0]

    def _step(
        self, state: _OptimizerState, step_size: float
    ) -> tuple[_OptimizerState, float, float]:
        """Return the next state and the squared changes in the rates and in the source totals."""
        domain_gradients = (self.metric @ state.residual).tolist()
        source_term = step_size * _normalize_by_source(
            col("error") - _weighted_sum(self.crossed, domain_gradients)
        )
        sources_df = state.sources.withColumn(
            "pulls", array_append("pulls", source_term)
        )
        gradient = col("pulls")[state.steps] + step_size * _weighted_sum(
            self.posterior, domain_gradients
        )
        max_rate = lit(float(self.targets.max_rate))
        rate = greatest(lit(0.0), least(max_rate, state.rate - gradient))

        rates_df = self._with_pulls(
            sources_df, state.steps + 1, "slot", "draw", "n_tokens", "posterior"
        )
        rates_df = rates_df.withColumns({"rate": rate, "earlier": state.rate})
        totals_df = rates_df.groupBy("slot").agg(
            expr("sum(rate * n_tokens) AS reached"),
            expr("sum(pow(rate - earlier, 2) * n_tokens) AS moved"),
            _token_weighted_sums([col("rate") * prob for prob in self.posterior]).alias(
                "expected"
            ),
        )
        previous_df = sources_df.select(
            "slot", "tokens", "crossed", "goal", "pulls", "error"
        )
        error = col("reached") - col("goal")
        sources_df = totals_df.join(previous_df.hint("merge"), "slot").withColumns(
            {
                "change": _normalize_by_source((error - col("error")) ** 2),
                "error": error,
            }
        )
        return self._measure(sources_df, state.steps + 1, rate, "moved", "change")

    def _measure(
        self, sources_df: DataFrame, steps: int, rate: Column, *extra_cols: str
    ) -> tuple:
        """Materialize `sources_df` and return its state, followed by the sums of `extra_cols`."""
        error = col("error")
        n_domains = len(self.crossed)
        explained_exprs = [
            _normalize_by_source(error * tokens) for tokens in self.crossed
        ]
        summary_exprs = [
            error,
            F.abs(error),
            _normalize_by_source(error**2),
            *extra_cols,
        ]
        sum_cols = [
            *_array_elements("expected", n_domains),
            *explained_exprs,
            *summary_exprs,
        ]
        metric_exprs = {
            f"total_{i}": F.sum(column) for i, column in enumerate(sum_cols)
        }
        materialized_df, metrics = materialize_with_metrics(sources_df, **metric_exprs)
        sums = np.array([metrics[name] or 0.0 for name in metric_exprs])
        expected, explained, (net_error, abs_error, loss, *extra_sums) = np.split(
            sums, [n_domains, 2 * n_domains]
        )
        domain_errors = expected - self.domain_goal
        residual = domain_errors - explained
        # With many sources, each error alone is within tolerance, so sum errors of the same sign.
        max_error = np.abs(domain_errors).max(initial=(abs_error + abs(net_error)) / 2)
        return (
            _OptimizerState(
                materialized_df,
                steps,
                rate,
                residual,
                loss + self._loss(residual),
                max_error,
            ),
            *extra_sums,
        )

    def _loss(self, residual: np.ndarray) -> float:
        return residual @ self.metric @ residual

    def _with_pulls(
        self, sources_df: DataFrame, steps: int, *columns: str
    ) -> DataFrame:
        """Add source gradient terms (`pulls`) to the scored rows, projected to `columns` if given."""
        scored_df = self.scored.select(*columns or self.scored.columns)
        gradients_df = sources_df.select("slot", "pulls")
        if self.sources.count <= _INLINED_SOURCES:
            lookup = dict(gradients_df.collect())
            position = array_position(
                _array_literal(list(lookup), "string"), col("slot")
            ).cast("int")
            return scored_df.withColumn(
                "pulls",
                _array_literal([*lookup.values()], "array<double>")[position - 1],
            )
        estimated_bytes = self.name_bytes + self.sources.count * (
            _BYTES_PER_SOURCE + 8 * steps
        )
        if estimated_bytes <= MAX_BROADCAST_BYTES:
            return scored_df.join(broadcast(gradients_df), "slot")
        return self.sources.attach(scored_df, partners=gradients_df)


def _array_elements(array_col: str, size: int) -> list[Column]:
    return [col(array_col)[i] for i in range(size)]


def _weighted_sum(values: list[Column], weights: list[float]) -> Column:
    return sum((value * weight for value, weight in zip(values, weights)), lit(0.0))


def _token_weighted_sums(values: list[Column]) -> Column:
    """Aggregate `values` into an array of sums weighted by `n_tokens`."""
    return array(*(F.sum(value * col("n_tokens")) for value in values)).cast(
        "array<double>"
    )


def _normalize_by_source(total: Column) -> Column:
    """Divide `total` by the source's damped token count; return 0 if the source has no tokens."""
    return coalesce(try_divide(total, (1 + _DAMPING) * col("tokens")), lit(0.0))


def _array_literal(values: list, kind: str) -> Column:
    """Build an array column from a single literal, regardless of the length of `values`."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")
