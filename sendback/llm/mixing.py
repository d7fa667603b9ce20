"""Resample a corpus to target domain weights, given soft domain assignments for each document.

Document ``i`` has ``n_i`` tokens, a posterior ``p_id`` for each domain, and a sampling rate
``r_i``. The expected token count of domain ``d`` is then ``sum_i r_i n_i p_id``. The rates are
fitted by projected gradient descent on the squared errors against the targets, each relative to
the domain's available tokens.

A step updates ``r_i`` by ``sum_d p_id residual_d``, where ``residual_d`` is that relative error,
and clips it to its range. The small residual history therefore determines every rate, and each
step is a single scan that aggregates a few narrow columns per domain. The corpus is classified
only once.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import clamp, sum_or_zero
from sendback.llm.columns import (
    bind_once,
    typed_literal,
    document_key,
    text_or_empty,
    hash_to_uniform,
    unique_column_name,
    with_struct_fields,
)
from sendback.llm.domains import DomainClassifier
from sendback.llm.tables import repartition_small_input, store
from sendback.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

TokensByDomain = Mapping[str, float]

# Checkpoint the rates at this interval to bound the number of updates each step has to replay.
_STEPS_PER_STORE = 16


@dataclass(frozen=True)
class MixTargets:
    """The token budget of a mixture and its allocation across domains.

    Attributes:
        weights: Relative weight of each domain. A domain with weight 0 is removed. A domain
            without a weight is left unchanged and does not count toward the budget.
        budget_share: Mixture size as a fraction of the tokens available in the weighted domains.
        total_tokens: Mixture size in tokens. Overrides ``budget_share``.
        max_rate: Maximum expected number of times a document is sampled.
        exact_shares: Scale down the whole mixture until the scarcest domain can meet its share.
            Otherwise a domain with too few tokens is capped at its maximum, and the deficit is
            redistributed to the other domains by weight.
    """

    weights: TokensByDomain
    budget_share: float = 1.0
    total_tokens: float | None = None
    max_rate: float = 4.0
    exact_shares: bool = False

    def __post_init__(self) -> None:
        sizes = (self.budget_share, self.total_tokens, self.max_rate)
        if any(size is not None and size <= 0 for size in sizes):
            raise ValueError("the budget and max_rate must be positive")
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative")

    def wanted(self, available: TokensByDomain) -> dict[str, float]:
        """Allocate the budget in proportion to the weights, ignoring per-domain limits."""
        tokens_per_weight = self._budget(available) / (sum(self.weights.values()) or 1)
        return {
            domain: weight * tokens_per_weight
            for domain, weight in self.weights.items()
        }

    def reachable(self, available: TokensByDomain) -> dict[str, float]:
        """Return a feasible token target for each domain in ``available``."""
        limits = {
            domain: self.max_rate * tokens for domain, tokens in available.items()
        }
        targets = {
            d: 0.0 if d in self.weights else min(available[d], limits[d])
            for d in available
        }
        weights = {
            domain: self.weights[domain]
            for domain in available
            if self.weights.get(domain)
        }
        budget = self._budget(available)
        for domain in sorted(weights, key=lambda d: limits[d] / weights[d]):
            share = weights[domain] / sum(weights.values())
            if self.exact_shares:
                budget = min(budget, limits[domain] / share)
            targets[domain] = min(budget * share, limits[domain])
            budget -= targets[domain]
            del weights[domain]
        return targets

    def _budget(self, available: TokensByDomain) -> float:
        base_tokens = sum(
            tokens for domain, tokens in available.items() if domain in self.weights
        )
        return self.total_tokens or self.budget_share * base_tokens


@dataclass(frozen=True)
class Mixture:
    """The fitted sampling rates of a corpus.

    ``members`` is the materialized corpus, with the posteriors in its last column. ``pulls`` holds
    the per-domain residuals of each step. ``shortfall`` is the number of tokens by which a domain
    falls short of its share. ``converged`` is false if the step limit was reached while
    ``expected_tokens`` was still moving toward ``target_tokens``.
    """

    members: DataFrame
    domains: Sequence[str]
    pulls: Sequence[Sequence[float]]
    max_rate: float
    target_tokens: TokensByDomain
    expected_tokens: TokensByDomain
    shortfall: TokensByDomain
    converged: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        targets: MixTargets,
        tokens: Column | str | None = None,
        keep: Sequence[str] = ("*",),
        seed: int = 0,
        max_steps: int = 200,
        tolerance: float = 1e-4,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "Mixture":
        """Classify each full text, materialize the result with the ``keep`` columns, and fit rates.

        Document size comes from ``tokens`` and defaults to the word count; null is treated as 0.
        A domain that is not the top prediction for any document gets no target. If no domain has
        a target, as with an empty table or an untrained classifier, every rate is 1. Iteration
        stops when no domain's token count changes by more than ``tolerance`` times the corpus
        size. Shortfalls and failure to converge are logged as warnings.
        """
        domains = classifier.domains
        struct_name = unique_column_name(docs, "document")
        features = F.struct(
            classifier.describe(text_or_empty(text)).alias("described"),
            F.greatest(F.lit(0) if tokens is None else tokens, F.lit(0))
            .cast("long")
            .alias("size"),
            hash_to_uniform(F.lit(seed), document_key(doc_id, text)).alias("draw"),
        )

        def flatten_features(struct: Column) -> Column:
            flattened = struct["described"].withField("draw", struct["draw"])
            return (
                flattened
                if tokens is None
                else flattened.withField("n_tokens", struct["size"])
            )

        document = bind_once(features, flatten_features)
        classified_df = store(
            repartition_small_input(docs).select(*keep, document.alias(struct_name))
        )

        rates_df = classified_df.select(
            f"{struct_name}.n_tokens",
            f"{struct_name}.posteriors",
            F.lit(1.0).alias("rate"),
        )
        available = _compute_expected_tokens(rates_df, domains)
        present = {
            domains[i]: available[domains[i]] for i in _collect_top_domains(rates_df)
        }
        target_tokens = targets.reachable(present)
        requested = targets.wanted(present)
        abs_tolerance = tolerance * sum(available.values())
        with scratch_scope(docs.sparkSession):
            residuals, expected, converged = _run_projected_descent(
                rates_df,
                available,
                target_tokens,
                targets.max_rate,
                max_steps,
                abs_tolerance,
            )
        deficits = {
            d: n - targets.max_rate * present.get(d, 0.0) for d, n in requested.items()
        }
        if shortfall := {domain: n for domain, n in deficits.items() if n > 0}:
            logger.warning(
                "these domains lack tokens to fill their shares: %s", shortfall
            )
        if not converged:
            logger.warning(
                "after %d steps the rates give %s, not %s",
                max_steps,
                expected,
                target_tokens,
            )
        return cls(
            classified_df,
            domains,
            residuals,
            targets.max_rate,
            target_tokens,
            expected,
            shortfall,
            converged,
        )

    def with_rates(self) -> DataFrame:
        """Add ``n_tokens``, ``posteriors``, ``domain``, ``rate`` and ``n_copies`` to every row.

        ``domain`` is the most likely domain, with ties broken by name. ``n_copies`` is the rate
        after unbiased stochastic rounding, driven by a hash of the document. A null or empty text
        has no tokens, uniform posteriors and no domain. Duplicate rows are counted separately and
        sampled identically. Existing columns with these names are overwritten.
        """
        return with_struct_fields(self.members, self._decision()).drop(
            self.members.columns[-1]
        )

    def sample(self) -> DataFrame:
        """Return ``n_copies`` unchanged copies of each row (see ``with_rates``), with no shuffle."""
        struct_name = self.members.columns[-1]
        copies = F.explode(F.array_repeat(F.lit(True), self._decision()["n_copies"]))
        return self.members.withColumn(struct_name, copies).drop(struct_name)

    def _decision(self) -> Column:
        document = F.col(self.members.columns[-1])
        domain = F.get(
            typed_literal(self.domains, "array<string>"),
            _top_domain_index(document["posteriors"]),
        )

        def add_sampling_fields(rate: Column) -> Column:
            return (
                document.dropFields("draw")
                .withField("domain", F.when(document["n_tokens"] > 0, domain))
                .withField("rate", rate)
                .withField("n_copies", F.floor(rate + document["draw"]).cast("int"))
            )

        return bind_once(
            _replay_rate_updates(
                F.lit(1.0), document["posteriors"], self.pulls, self.max_rate
            ),
            add_sampling_fields,
        )


def _run_projected_descent(
    rates_df: DataFrame,
    available: TokensByDomain,
    targets: TokensByDomain,
    max_rate: float,
    max_steps: int,
    abs_tolerance: float,
) -> tuple[list[list[float]], TokensByDomain, bool]:
    """Return each step's residuals, the final expected token counts, and a convergence flag."""
    residuals, checkpoint_step, expected = [], 0, available
    converged = all(target == available[domain] for domain, target in targets.items())
    while not converged and len(residuals) < max_steps:
        residuals.append(
            [
                (targets[d] - expected[d]) / available[d] if d in targets else 0.0
                for d in available
            ]
        )
        rate = _replay_rate_updates(
            F.col("rate"), F.col("posteriors"), residuals[checkpoint_step:], max_rate
        )
        updated_df = rates_df.withColumn("rate", rate)
        if len(residuals) - checkpoint_step == _STEPS_PER_STORE:
            rates_df = updated_df = store(updated_df)
            checkpoint_step = len(residuals)
        previous, expected = expected, _compute_expected_tokens(
            updated_df, list(available)
        )
        converged = all(
            abs(expected[domain] - previous[domain]) <= abs_tolerance
            for domain in available
        )
    return residuals, expected, converged


def _replay_rate_updates(
    rate: Column,
    posteriors: Column,
    residuals: Sequence[Sequence[float]],
    max_rate: float,
) -> Column:
    """Apply the recorded projected gradient steps to a document's sampling rate."""

    def apply_step(current_rate: Column, step_residuals: Column) -> Column:
        deltas = F.zip_with(
            posteriors, step_residuals, lambda posterior, residual: posterior * residual
        )
        return clamp(
            F.aggregate(deltas, current_rate, lambda acc, x: acc + x), 0.0, max_rate
        )

    return F.aggregate(
        typed_literal(residuals, "array<array<double>>"), rate, apply_step
    )


def _compute_expected_tokens(
    rates_df: DataFrame, domains: Sequence[str]
) -> dict[str, float]:
    if not domains:
        return {}
    tokens_df = rates_df.select(
        (F.col("rate") * F.col("n_tokens")).alias("tokens"), "posteriors"
    )
    totals = (
        sum_or_zero(F.col("tokens") * F.col("posteriors")[d])
        for d in range(len(domains))
    )
    return dict(zip(domains, tokens_df.agg(*totals).first()))


def _top_domain_index(posteriors: Column) -> Column:
    return F.array_position(posteriors, F.array_max(posteriors)).cast("int") - 1


def _collect_top_domains(df: DataFrame) -> list[int]:
    top_domains_df = df.filter(F.col("n_tokens") > 0).agg(
        F.collect_set(_top_domain_index(F.col("posteriors")))
    )
    return sorted(top_domains_df.first()[0])
