"""Test posteriors and sampling rates against reference naive Bayes and bounded least squares."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendback.llm.domains import DomainClassifier
from sendback.llm.mixing import MixTargets, Mixture
from sendback.llm.queries import mixing_rates
from sendback.llm.recipe import LANGUAGE_WEIGHTS
from sendback.llm.tables import read_corpus
from tests.llm.helpers import (
    assert_jvm_only_plan,
    get_physical_plan,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, domain string"
TRAINING_ROWS = [
    (generate_text(-1, 3000, language), language) for language in ("de", "en", "fr")
]

# Mostly monolingual documents, plus some that are about half English and half German.
DOCUMENT_ROWS = [(n, generate_text(n, 20 + n % 9)) for n in range(300)]
DOCUMENT_ROWS += [(300 + n, generate_text(n, 25, "de")) for n in range(60)]
DOCUMENT_ROWS += [
    (400 + n, f"{generate_text(n, 60)} {generate_text(n, 55 + n % 11, 'de')}")
    for n in range(40)
]


@pytest.fixture(scope="module")
def classifier(spark) -> DomainClassifier:
    return DomainClassifier.fit(
        table(spark, [*TRAINING_ROWS, (None, "es"), ("os", None)], LABELLED_SCHEMA)
    )


def expected_tokens(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def solve_optimal_tokens(
    token_matrix: np.ndarray, target_tokens: np.ndarray, max_rate: float
) -> np.ndarray:
    """Solve the bounded least squares by exact coordinate descent and return tokens per domain."""
    domain_totals = token_matrix.sum(axis=0)
    rates = np.zeros(len(token_matrix))
    for _ in range(500):
        for i, row in enumerate(token_matrix):
            step = (
                row
                @ ((target_tokens - rates @ token_matrix) / domain_totals)
                / (row @ (row / domain_totals))
            )
            rates[i] = min(max(rates[i] + step, 0), max_rate)
    return rates @ token_matrix


def test_posteriors_match_reference_naive_bayes(spark, classifier):
    texts = [
        DOCUMENT_ROWS[0][1],
        *(text for _, text in DOCUMENT_ROWS[-5:]),
        "th sch",
        "zzz",
    ]
    words = {word for text in (*texts, *dict(TRAINING_ROWS)) for word in text.split()}
    hashed_df = table(spark, enumerate(words)).selectExpr(
        "text", "pmod(hash(text), 4096)"
    )
    bucket_by_word = dict(hashed_df.collect())

    def vectorize(text: str) -> np.ndarray:
        return np.bincount(
            [bucket_by_word[word] for word in text.split()], minlength=4096
        )

    train_counts = np.array([vectorize(text) for text, _ in TRAINING_ROWS])
    background_probs = (1 + train_counts.sum(axis=0)) / (4096 + train_counts.sum())
    smoothed_probs = (
        0.9 * train_counts / train_counts.sum(axis=1, keepdims=True)
        + 0.1 * background_probs
    )
    classified_df = table(spark, enumerate(texts)).select(
        "text", classifier.describe(F.col("text"))
    )
    for text, (n_tokens, posteriors) in classified_df.collect():
        likelihoods = np.exp(
            np.log(smoothed_probs) @ vectorize(text) * min(1, 20 / n_tokens)
        )
        assert posteriors == pytest.approx(likelihoods / likelihoods.sum(), abs=1e-3)


def test_fit_meets_targets_with_soft_assignments_and_classifies_once(spark, classifier):
    targets = MixTargets({"de": 3, "en": 2, "fr": 9, "unknown": 9})
    mixture = Mixture.fit(table(spark, DOCUMENT_ROWS), classifier, targets)
    rates_df = mixture.with_rates()
    assert_jvm_only_plan(rates_df)
    assert "regexp_extract_all" not in get_physical_plan(rates_df) + get_physical_plan(
        mixture.sample()
    )
    rows = rates_df.collect()
    total_tokens = sum(row.n_tokens for row in rows)
    posteriors = np.array([row.posteriors for row in rows])
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and (posteriors.max(axis=1) < 0.9).sum() > 10
    )
    assert expected_tokens(rows) / total_tokens == pytest.approx(
        [0.6, 0.4, 0], abs=0.002
    )
    assert expected_tokens(rows) == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert mixture.converged and set(mixture.shortfall) == {"fr", "unknown"}

    sample_counts = Counter(row.doc_id for row in mixture.sample().collect())
    assert sample_counts == Counter({row.doc_id: row.n_copies for row in rows})
    assert sample_counts.total() == pytest.approx(
        sum(row.rate for row in rows), rel=0.1
    )


def test_conflicting_targets_converge_to_least_squares_optimum(
    spark, classifier, monkeypatch
):
    monkeypatch.setattr("sendback.llm.mixing._STEPS_PER_STORE", 4)
    targets = MixTargets({"de": 1, "en": 0}, max_rate=2.0)
    mixture = Mixture.fit(table(spark, DOCUMENT_ROWS[360:]), classifier, targets)
    rows = mixture.with_rates().collect()
    token_matrix = np.array(
        [row.n_tokens * np.array(row.posteriors[:2]) for row in rows]
    )
    target_tokens = np.array(list(mixture.target_tokens.values()))
    optimal_tokens = solve_optimal_tokens(token_matrix, target_tokens, 2.0)
    assert (
        abs(optimal_tokens - target_tokens).min() > 0.02 * token_matrix.sum()
        and len(mixture.pulls) > 4
    )
    assert expected_tokens(rows)[:2] == pytest.approx(
        optimal_tokens, abs=0.005 * token_matrix.sum()
    )


def test_rates_stay_in_bounds_when_token_budget_is_infeasible(spark, classifier):
    targets = MixTargets({"de": 1, "en": 0}, total_tokens=100_000, max_rate=2.0)
    for row in (
        Mixture.fit(table(spark, DOCUMENT_ROWS[:360]), classifier, targets)
        .with_rates()
        .collect()
    ):
        assert row.rate == pytest.approx(2 if row.domain == "de" else 0, abs=1e-6)
        assert 0 <= row.rate <= 2


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, {"a": 20, "b": 660, "c": 330, "other": 7}),
        ({"total_tokens": 40}, {"a": 10, "b": 20, "c": 10, "other": 7}),
        ({"exact_shares": True}, {"a": 20, "b": 40, "c": 20, "other": 7}),
        ({"budget_share": 9}, {"a": 20, "b": 1000, "c": 1000, "other": 7}),
    ],
)
def test_small_domain_is_capped_and_shrinks_mixture_only_if_configured(
    options, expected
):
    targets = MixTargets({"a": 1, "b": 2, "c": 1, "absent": 5}, max_rate=2.0, **options)
    assert targets.reachable(
        {"a": 10, "b": 500, "c": 500, "other": 7}
    ) == pytest.approx(expected)


def test_fit_reports_non_convergence_at_max_steps(spark, classifier, caplog):
    targets = MixTargets({"de": 9, "en": 1})
    assert not Mixture.fit(
        table(spark, DOCUMENT_ROWS), classifier, targets, max_steps=1
    ).converged
    assert "after 1 steps" in caplog.text


def test_handles_edge_case_rows(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 40_000, "de")),
        (None, "th er"),
        (5, "on"),
        (5, "on"),
    ]
    docs_df = with_clashing_columns(
        table(spark, rows), "rate", "draw", "posteriors", "document"
    )
    mixture = Mixture.fit(
        docs_df, classifier, MixTargets({"de": 1, "en": 1}), max_steps=5
    )
    actual = mixture.with_rates().collect()
    assert Counter(row.domain for row in actual) == {None: 2, "de": 1, "en": 3}
    assert all(
        row.posteriors == pytest.approx([1 / 3] * 3) for row in actual if not row.text
    )
    assert len({(row.rate, row.n_copies) for row in actual if row.doc_id == 5}) == 1
    sample_df = mixture.sample()
    assert sample_df.columns == docs_df.columns and sample_df.count() == sum(
        row.n_copies for row in actual
    )


def test_rates_default_to_one_without_domains_and_empty_input_stays_empty(
    spark, classifier
):
    empty_classifier = DomainClassifier.fit(table(spark, [], LABELLED_SCHEMA))
    targets = MixTargets({"en": 1})
    rates_df = Mixture.fit(
        table(spark, DOCUMENT_ROWS[:3]), empty_classifier, targets
    ).with_rates()
    assert [row.rate for row in rates_df.collect()] == [1, 1, 1]
    assert Mixture.fit(table(spark, []), classifier, targets).sample().collect() == []


def test_query_meets_target_weights_for_predicted_and_true_languages(spark, corpus):
    true_labels = dict(
        read_corpus(spark, corpus, "documents").select("doc_id", "lang").collect()
    )
    rows = mixing_rates(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    total_tokens = sum(row.n_tokens for row in rows)
    weights = [LANGUAGE_WEIGHTS[language] for language in sorted(LANGUAGE_WEIGHTS)]
    assert expected_tokens(rows) / total_tokens == pytest.approx(weights, abs=0.001)
    for language, weight in LANGUAGE_WEIGHTS.items():
        language_tokens = sum(
            row.rate * row.n_tokens
            for row in rows
            if true_labels[row.doc_id] == language
        )
        assert language_tokens / total_tokens == pytest.approx(weight, abs=0.02)
