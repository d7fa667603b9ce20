"""Allow or block pages by URL, using explicit rules and falling back to a trained model."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.llm.columns import (
    bind_once,
    typed_literal,
    text_or_empty,
    with_struct_fields,
)
from sendback.llm.url_model import UrlModel, extract_host, extract_path


class UrlRule(NamedTuple):
    """An allow or block rule matching a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, without a shuffle.

    The longest matching rule applies, with ties going to block rules, and ``rule`` holds its host
    and path. If no rule matches, ``rule`` is null and the page is blocked if its probability exceeds
    ``threshold``. A URL that is null or lacks ``://`` has an empty host and path and falls back to
    the model. Every row is classified, including duplicates, and empty input produces empty output.
    Existing columns with these names are overwritten.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rules_array = typed_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def add_rule_and_probability(page: Column) -> Column:
        host, path = page["host"], page["path"]
        matching_rules = F.filter(
            rules_array,
            lambda rule: _is_in_domain(host, rule["host"])
            & path.startswith(rule["path"]),
        )
        probability = model.block_probability(host, path)
        return page.withField("rule", F.get(matching_rules, 0)).withField(
            "probability", probability
        )

    def resolve_verdict(page: Column) -> Column:
        rule = page["rule"]
        model_verdict = F.when(page["probability"] > threshold, "block").otherwise(
            "allow"
        )
        return F.struct(
            page["host"].alias("host"),
            page["path"].alias("path"),
            F.concat(rule["host"], rule["path"]).alias("rule"),
            F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
            page["probability"].alias("block_probability"),
        )

    url_text = text_or_empty(url)
    url_parts = F.struct(
        extract_host(url_text).alias("host"), extract_path(url_text).alias("path")
    )
    return with_struct_fields(
        pages,
        bind_once(bind_once(url_parts, add_rule_and_probability), resolve_verdict),
    )


def _is_in_domain(host: Column, domain: Column) -> Column:
    return (host == domain) | host.endswith(F.concat(F.lit("."), domain))
