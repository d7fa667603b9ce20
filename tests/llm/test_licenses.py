"""Test license scanning against exhaustive SQL, a pure-Python reference and injected notices."""

import random
import re

import pytest

from sendback.llm.definitions import LICENSE_SCAN_SQL
from sendback.llm.license_templates import (
    LICENSE_TEMPLATES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from sendback.llm.licenses import ScanSettings, scan_licenses
from sendback.llm.queries import license_scan
from tests.comparing import assert_same_table
from tests.llm.helpers import (
    assert_jvm_only_plan,
    generate_text,
    run_corpus_sql,
    table,
    with_clashing_columns,
)


def collect_licenses(result_df) -> dict:
    return {
        row.doc_id: dict(zip(row.licenses, row.containments))
        for row in result_df.collect()
    }


def plain_scan(text: str) -> dict[str, float]:
    def get_shingles(passage: str) -> list[tuple]:
        words = re.findall(r"[^\W_]+", passage.lower())
        return list(zip(words, words[1:], words[2:]))

    doc_shingles, matches = get_shingles(text), []
    for name, passage, kind in LICENSE_TEMPLATES:
        template_shingles, span = (
            set(get_shingles(passage)),
            5 * (len(get_shingles(passage)) + 2) // 4,
        )
        hits = [
            pos
            for pos, shingle in enumerate(doc_shingles)
            if shingle in template_shingles
        ]
        for start in hits:
            window_hits = [pos for pos in hits if start <= pos <= start + span]
            n_matched = len({doc_shingles[pos] for pos in window_hits})
            if (containment := n_matched / len(template_shingles)) >= (
                0.8 if kind == "notice" else 1
            ):
                margin = 25 * (kind == "reservation")
                matches.append(
                    (
                        2 * n_matched - len(template_shingles),
                        containment,
                        name,
                        window_hits,
                        margin,
                    )
                )

    def get_best_score(midpoint: int, margin: int) -> int:
        nearby_matches = (
            m for m in matches if any(abs(pos - midpoint) <= margin for pos in m[3])
        )
        return max(nearby_matches)[0]

    return {
        name: containment
        for score, containment, name, window_hits, margin in sorted(matches)
        if score == get_best_score(window_hits[len(window_hits) // 2], margin)
    }


def test_distinguishes_similar_notices(spark):
    # The author and program names are fictional.
    notices = {name: "\n\n".join(parts) for name, parts in LICENSE_NOTICES.items()}
    copyright_header = "Copyright (c) 2020, Example Corp.\nAll rights reserved.\n\n"
    bulleted = re.sub(r"\d\. ", "* ", notices["BSD-3-Clause"])
    cases = {
        notices["LGPL-3.0"].replace("This program", "Libexample"): ["LGPL-3.0"],
        notices["LGPL-2.1"].replace("program", "library"): ["LGPL-2.1"],
        notices["GPL-2.0"].replace("2 of the License", "2"): ["GPL-2.0"],
        LICENSE_NOTICES["GPL-2.0"][0].replace("2 of the License", "2"): ["GPL-2.0"],
        copyright_header
        + bulleted.replace("the copyright holder", "Example Corp."): ["BSD-3-Clause"],
        copyright_header + notices["BSD-2-Clause"]: ["BSD-2-Clause"],
        f"{notices['MIT']} {notices['Apache-2.0']}": ["Apache-2.0", "MIT"],
        f"{copyright_header} {generate_text(1, 60)} {notices['ISC']}": [
            "ISC",
            "Proprietary",
        ],
        "GNU Lesser General Public License, version 4": [],
    }
    actual = collect_licenses(scan_licenses(table(spark, enumerate(cases))))
    assert [list(actual[doc_id]) for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_edited_notices_match_reference_scan(spark):
    rng = random.Random(1)

    def apply_random_edits(template: LicenseTemplate) -> str:
        words = template.text.split()
        edits = (
            rng.choices([word, "", "th", f"{word} on"], [90, 1, 1, 1]) for word in words
        )
        return " ".join(word for (word,) in edits)

    texts = [
        " ".join(map(apply_random_edits, rng.sample(LICENSE_TEMPLATES, 2)))
        for _ in range(40)
    ]
    expected = dict(enumerate(map(plain_scan, texts)))
    assert (
        sum(
            containment < 1
            for licenses in expected.values()
            for containment in licenses.values()
        )
        > 25
    )
    assert collect_licenses(scan_licenses(table(spark, enumerate(texts)))) == expected


def test_query_matches_reference_sql(spark, corpus):
    result_df = license_scan(spark, corpus)
    assert_jvm_only_plan(result_df)
    expected = run_corpus_sql(corpus, LICENSE_SCAN_SQL)
    assert any(expected["licenses"].to_pylist())
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(rows_per_band=2, stride=3)]
)
def test_detects_every_template_at_every_offset(spark, settings):
    cases = [
        (
            name,
            f"{generate_text(n, n)} {passage.upper()}\n{generate_text(-n, 3 * (n % 2))}",
        )
        for name, passage, _ in LICENSE_TEMPLATES
        for n in range(9)
    ]
    docs_df = table(spark, enumerate(text for _, text in cases))
    actual = collect_licenses(scan_licenses(docs_df, settings=settings))
    assert actual == {doc_id: {name: 1.0} for doc_id, (name, _) in enumerate(cases)}


def test_applies_containment_threshold_to_edited_and_fragmented_notices(spark):
    # A synthetic license with 32 distinct words, giving 30 shingles.
    words = [f"clause{n}" for n in range(32)]

    def replace_words(*positions: int) -> str:
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(words)
        )

    fragmented = f" {generate_text(0, 200)} ".join(
        " ".join(words[i : i + 8]) for i in range(0, 32, 6)
    )
    texts = [
        replace_words(10),
        replace_words(10, 20),
        replace_words(10, 20, 31),
        fragmented,
    ]
    templates = [LicenseTemplate("Own", " ".join(words))]
    actual = collect_licenses(scan_licenses(table(spark, enumerate(texts)), templates))
    assert actual == {0: {"Own": 0.9}, 1: {"Own": 0.8}, 2: {}, 3: {}}


@pytest.mark.parametrize("piece_shingles", [1, 2, 5])
def test_lsh_band_count_bounds_false_negative_rate(piece_shingles):
    settings = ScanSettings(rows_per_band=2)
    similarity = settings.least_similarity(piece_shingles)
    assert (1 - similarity**2) ** settings.bands_for(
        piece_shingles
    ) <= settings.miss_chance


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, f"{generate_text(4, 50_000)} {proprietary}"),
        (None, mit),
    ]
    rows += [(5, mit), (5, mit), (5, proprietary)]
    docs_df = with_clashing_columns(
        table(spark, rows), "words", "license", "start", "hash_0"
    )
    result_df = scan_licenses(docs_df)
    assert result_df.count() == 6
    assert {
        doc_id: list(licenses)
        for doc_id, licenses in collect_licenses(result_df).items()
    } == {
        1: [],
        2: [],
        3: [],
        4: ["Proprietary"],
        5: ["MIT", "Proprietary"],
        None: ["MIT"],
    }
    assert scan_licenses(table(spark, [])).collect() == []


@pytest.mark.parametrize("templates", [[], [LicenseTemplate("Short", "two words")]])
def test_rejects_templates_without_shingles(spark, templates):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(table(spark, []), templates)
