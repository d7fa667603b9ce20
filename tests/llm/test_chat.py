"""Round-trip tests for chat formatting and parsing. All conversation turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from sendback.llm.chat import ChatTemplate, compute_chat_digests, format_chats
from sendback.llm.definitions import CHAT_AUDIT_SQL
from sendback.llm.queries import chat_audit
from tests.comparing import assert_same_table
from tests.llm.helpers import (
    assert_jvm_only_plan,
    generate_text,
    run_corpus_sql,
    table,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_unescape(text: str) -> str:
    return re.sub(r"\\(.?)", r"\1", text, flags=re.DOTALL)


def reference_parse(formatted: str, template: ChatTemplate) -> list[tuple[str, str]]:
    prefix, *segments = formatted.split(template.opener)
    assert prefix == ""
    turns = []
    for segment in segments:
        role, _, rest = segment.partition(template.separator)
        text, _, suffix = rest.partition(template.closer)
        assert suffix == "\n"
        turns.append((reference_unescape(role), reference_unescape(text)))
    return turns


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_query_matches_reference_sql(spark, corpus):
    assert_same_table(
        chat_audit(spark, corpus).toArrow(), run_corpus_sql(corpus, CHAT_AUDIT_SQL)
    )


def test_splits_chats_with_null_or_tied_turn_numbers_or_long_texts(spark_at_scale):
    chats = {
        1: [str(n % 7) for n in range(5000)],
        2: ["same"] * 5000,
        3: ["x" * 60_000] * 4,
    }
    rows = [
        (n, None if n == 1 else 0, "assistant", text)
        for n in chats
        for text in chats[n]
    ]
    parts_df = format_chats(
        table(spark_at_scale, rows, TURNS_SCHEMA), bytes_per_part=100_000
    )
    sizes = [(row.conv_id, row.n_turns) for row in sorted(parts_df.collect())]
    assert (
        sizes
        == [(n, size) for n in (1, 2) for size in [1024] * 4 + [904]] + [(3, 2)] * 2
    )
    digests = {
        row.conv_id: row.loss_sha256 for row in compute_chat_digests(parts_df).collect()
    }
    assert digests == {n: sha256("".join(sorted(texts))) for n, texts in chats.items()}


def test_escapes_only_turns_that_conflict_with_template(spark):
    rows = [
        (1, 1, "assistant", r"\### user: </turn> ok"),
        (1, 0, "user", "Hi: # 1 <b>"),
    ]
    result_df = format_chats(table(spark, rows, TURNS_SCHEMA))
    assert_jvm_only_plan(result_df)
    (chat,) = result_df.collect()
    escaped = r"\\#\## user: <\/turn> ok"
    assert (
        chat.formatted
        == f"### user: Hi: # 1 <b></turn>\n### assistant: {escaped}</turn>\n"
    )
    assert [chat.formatted[start : start + n] for start, n in chat.loss_spans] == [
        escaped
    ]
    assert (chat.n_turns, chat.n_escaped) == (2, 1)


@pytest.mark.parametrize("template", [ChatTemplate(), ChatTemplate("[[", "::", "$$")])
def test_adversarial_turns_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    delimiters = [template.opener, template.separator, template.closer]
    fragments = [*delimiters, *"".join(delimiters), "\\", "\n", "😀", "assistant", "$1"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(10)
        ]
        for _ in range(60)
    ]
    rows = [
        (n, i, *turn) for n, turns in enumerate(chats) for i, turn in enumerate(turns)
    ]
    parts_df = format_chats(
        table(spark, rows, TURNS_SCHEMA), template, turns_per_part=4
    )
    parts = sorted(parts_df.collect())
    digests = sorted(compute_chat_digests(parts_df, template).collect())
    assert len(parts) == 3 * len(chats)
    for n, turns in enumerate(chats):
        formatted = "".join(part.formatted for part in parts if part.conv_id == n)
        assert reference_parse(formatted, template) == turns
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert digests[n] == (
            n,
            10,
            sha256(lines),
            len(loss_text),
            sha256(loss_text),
            len(formatted),
        )


def test_split_and_unsplit_conversations_have_same_digests(spark):
    turn_counts = {1: 2, 2: 7, None: 4}
    rows = [
        (n, i, "assistant", f"{n} {i}")
        for n in turn_counts
        for i in range(turn_counts[n])
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA)
    parts_df = format_chats(turns_df, turns_per_part=3)
    assert {(row.conv_id, row.n_parts) for row in parts_df.collect()} == {
        (1, 1),
        (2, 3),
        (None, 2),
    }
    split, unsplit = (
        compute_chat_digests(df).collect() for df in (parts_df, format_chats(turns_df))
    )
    assert len(split) == 3 and set(split) == set(unsplit)


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "x### a: b</turn>\n",
        "### a: b",
        "### a</turn>\n",
        "### a: b</turn>c</turn>\n",
        None,
    ]
    parsed_df = table(spark, enumerate(texts)).select(
        ChatTemplate().parse(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [None] * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000).replace("ing ing", "</turn>\\")
    rows = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(None, 0, "assistant", long_text)]
    turns_df = with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA), "part", "end", "escaped"
    )
    digests = {
        row.conv_id: row
        for row in compute_chat_digests(format_chats(turns_df)).collect()
    }
    assert digests[1][1:5] == (
        4,
        sha256("\n\nuser\na\nuser\na\nuser\nb\n"),
        0,
        sha256(""),
    )
    assert digests[None][3:5] == (len(long_text), sha256(long_text))
    assert (
        compute_chat_digests(format_chats(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


def test_rejects_delimiters_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(closer="|")
