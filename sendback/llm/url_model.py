"""Logistic regression on hashed character n-grams of a URL's host and path."""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.llm.columns import ascii_lower, bind_once, typed_literal, text_or_empty
from sendback.llm.tables import store
from sendback.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

NGRAM_LENGTHS = (3, 4, 5)

_LBFGS_HISTORY_SIZE = 10
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the path, up to ``?`` or ``#``. Host and path are empty if the URL lacks ``://``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier with ``weights`` ordered as host n-gram buckets, path n-gram buckets, bias.

    ``slope`` is the norm of the loss gradient at these weights, which is 0 at the optimum.
    """

    weights: Sequence[float]
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        url: str = "url",
        blocked: str = "blocked",
        max_urls_per_class: int = 1_000,
        n_buckets: int = 4096,
        penalty: float = 1e-4,
        max_steps: int = 100,
        tolerance: float = 2e-3,
    ) -> "UrlModel":
        """Fit on up to ``max_urls_per_class`` distinct URLs per class, sampled by hash.

        Classes are weighted equally, and ``penalty`` is the L2 regularisation strength. Each
        optimiser step runs one aggregation. Training stops once the gradient norm is within
        ``tolerance``, or with a warning after ``max_steps``. Unlabelled rows are skipped; if no rows
        remain, the model predicts 0.5 for every URL.
        """
        with scratch_scope(labelled.sparkSession):
            # The sample is bounded, so coalesce it to one partition to avoid a shuffle in each step.
            sample = _sample_training_examples(
                labelled, url, blocked, max_urls_per_class, n_buckets
            )
            objective = partial(_loss_and_gradient, store(sample).coalesce(1), penalty)
            weights, grad_norm = _minimise_lbfgs(
                objective, np.zeros(2 * n_buckets + 1), max_steps, tolerance
            )
        if grad_norm > tolerance:
            logger.warning(
                "after %d steps the gradient's length is %.2g", max_steps, grad_norm
            )
        return cls(weights.tolist(), grad_norm)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        return _predict_probability(
            _hash_url_features(host, path, len(self.weights) // 2), self.weights
        )


def _hash_url_features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return sparse ``bucket, value`` features.

    Host and path features are L2-normalised separately so that neither dominates.
    """

    def make_feature(bucket: Column, value: Column) -> Column:
        return F.struct(bucket.alias("bucket"), value.alias("value"))

    def hash_ngrams(url_part: Column, bucket_offset: int) -> Column:
        padded = F.concat(F.lit("^"), url_part, F.lit("$"))
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in NGRAM_LENGTHS
        )
        buckets = F.transform(
            F.concat(*ngrams),
            lambda ngram: bucket_offset + F.pmod(F.hash(ngram), F.lit(n_buckets)),
        )
        return bind_once(
            F.array_distinct(buckets),
            lambda active: F.transform(
                active, lambda bucket: make_feature(bucket, 1 / F.sqrt(F.size(active)))
            ),
        )

    bias = F.array(make_feature(F.lit(2 * n_buckets), F.lit(1.0)))
    return F.concat(hash_ngrams(host, 0), hash_ngrams(path, n_buckets), bias)


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    weights_array = typed_literal(list(weights), "array<double>")
    margin = F.aggregate(
        features,
        F.lit(0.0),
        lambda acc, x: acc + weights_array[x["bucket"]] * x["value"],
    )
    return 1 / (1 + F.exp(-margin))


def _sample_training_examples(
    labelled: DataFrame, url: str, blocked: str, limit: int, n_buckets: int
) -> DataFrame:
    urls = labelled.select(
        text_or_empty(url).alias("url"),
        F.col(blocked).cast("boolean").cast("int").alias("label"),
    ).distinct()
    allowed_urls, blocked_urls = (
        urls.filter(F.col("label") == label)
        .orderBy(F.xxhash64("url"), "url")
        .limit(limit)
        for label in (0, 1)
    )
    return allowed_urls.union(blocked_urls).select(
        "label",
        (0.5 / F.count("*").over(Window.partitionBy("label"))).alias("weight"),
        _hash_url_features(
            extract_host(F.col("url")), extract_path(F.col("url")), n_buckets
        ).alias("features"),
    )


def _loss_and_gradient(
    examples: DataFrame, penalty: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the regularised log loss and its gradient in a single aggregation.

    The loss is summed in an extra bucket after the last weight's.
    """
    label = F.col("label")
    sample_weight = F.col("weight")

    def compute_contributions(probability: Column) -> Column:
        residual = sample_weight * (probability - label)
        loss = -sample_weight * F.log(
            F.greatest(1 - F.abs(probability - label), F.lit(1e-300))
        )
        grad_entries = F.transform(
            "features", lambda f: f.withField("value", residual * f["value"])
        )
        loss_entry = F.struct(F.lit(len(weights)).alias("bucket"), loss.alias("value"))
        return F.array_append(grad_entries, loss_entry)

    contributions = bind_once(
        _predict_probability(F.col("features"), weights.tolist()), compute_contributions
    )
    sums = np.zeros(len(weights) + 1)
    for bucket, total in (
        examples.select(F.inline(contributions))
        .groupBy("bucket")
        .sum("value")
        .collect()
    ):
        sums[bucket] = total
    return sums[-1] + penalty * (weights @ weights) / 2, sums[:-1] + penalty * weights


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Minimise a convex function with L-BFGS and return the final parameters and gradient norm.

    A backtracking line search shrinks any step that fails to reduce the loss, preventing cycles.
    """
    (loss, grad), history, step_size = (
        objective(params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_steps):
        if np.linalg.norm(grad) <= tolerance:
            break
        step = -step_size * _apply_inverse_hessian(grad, history)
        new_loss, new_grad = objective(params + step)
        if new_loss > loss + 1e-4 * (grad @ step):
            step_size /= 4
            continue
        history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
        step_size = 1.0
    return params, float(np.linalg.norm(grad))


def _apply_inverse_hessian(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply a gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        grad = grad + (alphas.pop() - grad_diff @ grad / (step @ grad_diff)) * step
    return grad
