"""Naive Bayes classifier over hashed word features that estimates a text's domain probabilities."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.llm.columns import bind_once, typed_literal, split_words
from sendback.llm.sampling import sample_by_label

# Interpolation weight of the pooled word distribution in each domain's smoothed distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log-probabilities of each word hash bucket.

    Words are not independent, so log-likelihoods are scaled down to an effective length of at most
    ``evidence_words``. Otherwise the posterior would saturate for every long text, even one split
    evenly between two domains.
    """

    log_chances: Mapping[str, list[float]]
    n_buckets: int
    evidence_words: int = 20

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        domain: str = "domain",
        text: str = "text",
        max_bytes_per_domain: int = 1_000_000,
        n_buckets: int = 4096,
        max_labels: int = 2_000,
    ) -> "DomainClassifier":
        """Fit on word counts from a sample of about ``max_bytes_per_domain`` of whole texts.

        Rows with no domain or no words are ignored. The prior over domains is uniform.
        """
        sample_df = sample_by_label(
            labelled, domain, text, max_bytes_per_domain, max_labels
        )
        buckets_df = sample_df.select(
            "label", F.explode(_hash_word_buckets(F.col("text"), n_buckets))
        )
        counts: dict[str, list[int]] = {}
        for label, bucket, count in (
            buckets_df.groupBy(*buckets_df.columns).count().collect()
        ):
            if label not in counts:
                counts[label] = [0] * n_buckets
            counts[label][bucket] = count

        pooled_probs = _normalise_counts(
            [1 + sum(bucket_counts) for bucket_counts in zip(*counts.values())]
        )
        log_probs = {
            label: [
                round(
                    math.log((1 - _SMOOTHING) * domain_prob + _SMOOTHING * pooled_prob),
                    4,
                )
                for domain_prob, pooled_prob in zip(
                    _normalise_counts(counts[label]), pooled_probs
                )
            ]
            for label in sorted(counts)
        }
        return cls(log_probs, n_buckets)

    @property
    def domains(self) -> list[str]:
        """The domain labels, in the same order as the posteriors."""
        return list(self.log_chances)

    def describe(self, text: Column) -> Column:
        """Return a struct of a text's word count ``n_tokens`` and its domain ``posteriors``."""

        def score_buckets(buckets: Column) -> Column:
            n_tokens = F.size(buckets)
            scale = self.evidence_words / F.greatest(
                n_tokens, F.lit(self.evidence_words)
            )
            scores = F.transform(
                typed_literal(list(self.log_chances.values()), "array<array<double>>"),
                lambda log_probs: scale
                * F.aggregate(
                    buckets, F.lit(0.0), lambda acc, bucket: acc + log_probs[bucket]
                ),
            )
            return F.struct(
                n_tokens.cast("long").alias("n_tokens"),
                bind_once(scores, _softmax).alias("posteriors"),
            )

        return bind_once(_hash_word_buckets(text, self.n_buckets), score_buckets)


def _hash_word_buckets(text: Column, n_buckets: int) -> Column:
    return F.transform(
        split_words(text), lambda word: F.pmod(F.hash(word), F.lit(n_buckets))
    )


def _normalise_counts(counts: list[int]) -> list[float]:
    total = sum(counts)
    return [count / total for count in counts]


def _softmax(scores: Column) -> Column:
    return F.transform(
        scores,
        lambda score: 1
        / F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - score)),
    )
