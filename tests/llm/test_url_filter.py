"""Tests for URL rule matching and classifier accuracy on held-out hosts. All URLs are synthetic."""

import random

import numpy as np
import pytest

from sendback.llm.queries import page_verdicts
from sendback.llm.recipe import URL_RULES
from sendback.llm.tables import read_corpus
from sendback.llm.url_filter import UrlRule, classify_urls
from sendback.llm.url_model import UrlModel
from tests.llm.helpers import (
    assert_jvm_only_plan,
    generate_text,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, n_urls: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs with a keyword that predicts the label in either the host or the path."""
    rng, rows = random.Random(seed), []
    for _ in range(n_urls):
        blocked = rng.random() < 0.2
        word = rng.choice(
            ["casino", "pills", "jackpot"] if blocked else ["news", "wiki", "study"]
        )
        site = generate_text(rng.random(), 1)
        page = rng.randrange(10_000)
        layouts = (f"{word}-{site}.test/{page}", f"{site}.test/{word}/{page}")
        rows.append((f"https://{rng.choice(layouts)}", blocked))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    rows_with_nulls = [(None, False), ("https://casino.test/", None)]
    return UrlModel.fit(
        table(spark, generate_labelled_urls(1, 600) + rows_with_nulls, LABELLED_SCHEMA)
    )


def test_model_is_accurate_on_held_out_urls(spark, model):
    result = classify_urls(
        table(spark, generate_labelled_urls(2, 400), LABELLED_SCHEMA), model
    )
    assert_jvm_only_plan(result)
    rows = result.collect()
    for label in (False, True):
        correct = [
            (row.verdict == "block") == label for row in rows if row.blocked == label
        ]
        assert sum(correct) >= 0.97 * len(correct)


def test_features_and_fit_match_numpy_newton_reference(spark):
    rows = sorted(set(generate_labelled_urls(3, 80)))
    n_buckets = 64
    penalty = 0.01
    parts = [
        url.removeprefix("https://").replace("/", " /", 1).split() for url, _ in rows
    ]

    def extract_ngrams(part: str) -> set[str]:
        return {
            f"^{part}$"[i : i + n] for n in (3, 4, 5) for i in range(len(part) + 3 - n)
        }

    ngrams_df = table(
        spark,
        enumerate(
            set().union(
                *(extract_ngrams(part) for url_parts in parts for part in url_parts)
            )
        ),
    )
    bucket_by_ngram = dict(
        ngrams_df.selectExpr("text", f"pmod(hash(text), {n_buckets})").collect()
    )

    def to_unit_vector(part: str) -> np.ndarray:
        active = np.isin(
            range(n_buckets), [bucket_by_ngram[ngram] for ngram in extract_ngrams(part)]
        )
        return active / np.sqrt(active.sum())

    features = np.array(
        [[*to_unit_vector(host), *to_unit_vector(path), 1] for host, path in parts]
    )
    labels = np.array([blocked for _, blocked in rows])
    sample_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())
    weights = np.zeros(2 * n_buckets + 1)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty * weights
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)

    labelled = table(spark, rows, LABELLED_SCHEMA)
    model = UrlModel.fit(labelled, n_buckets=n_buckets, penalty=penalty, tolerance=1e-5)
    assert model.slope <= 1e-5 and model.weights == pytest.approx(weights, abs=2e-3)
    predictions = sorted(classify_urls(labelled, model).collect())
    assert [row.block_probability for row in predictions] == pytest.approx(
        probs, abs=1e-3
    )


def test_fit_logs_non_convergence_at_max_steps(spark, caplog):
    assert (
        UrlModel.fit(
            table(spark, generate_labelled_urls(1, 50), LABELLED_SCHEMA), max_steps=1
        ).slope
        > 2e-3
    )
    assert "after 1 steps" in caplog.text


def test_query_classifies_every_page(spark, corpus):
    verdicts = page_verdicts(
        spark, corpus, table(spark, generate_labelled_urls(1, 50), LABELLED_SCHEMA)
    )
    assert verdicts.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert verdicts.count() == read_corpus(spark, corpus, "pages").count()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "://net/": ("net", "/", "net/"),
        "x://É.internet/a\nb#c?d": ("É.internet", "/a\nb", None),
        "http://casino.org/fr/http://example.com/de/": (
            "casino.org",
            "/fr/http://example.com/de/",
            "org/fr/",
        ),
        "https://wiki.example.com/de/": ("wiki.example.com", "/de/", "example.com/de/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = classify_urls(
        table(spark, enumerate(cases), PAGES_SCHEMA), model, URL_RULES
    ).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == cases
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdicts.get(row.rule, model_verdict)


def test_handles_edge_case_rows_and_tied_rules(spark, model):
    long_url = "https://a.test/" + generate_text(1, 40_000).replace(" ", "/")
    rows = [(1, long_url), (None, "http://b.test/"), (None, "http://b.test/")]
    pages = with_clashing_columns(
        table(spark, rows, PAGES_SCHEMA), "host", "verdict", "record"
    )
    actual = classify_urls(
        pages, model, [UrlRule("allow", "test"), UrlRule("block", "test")]
    ).collect()
    assert sorted((row.host, row.verdict, row.record) for row in actual) == [
        (host, "block", "mine") for host in ("a.test", "b.test", "b.test")
    ]


def test_handles_empty_tables(spark, model):
    assert classify_urls(table(spark, [], PAGES_SCHEMA), model).collect() == []
    untrained = UrlModel.fit(table(spark, [], LABELLED_SCHEMA))
    row = classify_urls(
        table(spark, [(1, "http://a.test/")], PAGES_SCHEMA), untrained
    ).first()
    assert (row.rule, row.verdict, row.block_probability) == (None, "allow", 0.5)
