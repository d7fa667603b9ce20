r"""Format conversations as training text that parses back to exactly the original turns.

The grammar is::

    conversation = { opener role separator text closer "\n" }

An opener starts a new turn wherever it appears. Within roles and texts, backslash is the escape
character: it is dropped and the next character is read literally. Each turn is rendered, parsed
and compared with its source, at increasing escape levels until it round-trips. This leaves
ordinary turns unchanged and prevents a turn's content from spoofing another turn.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import integer_quotient
from sendback.llm.columns import bind_once, text_or_empty
from sendback.llm.tables import store, materialise_lookup
from sendback.operators.lookups import join_lookups
from sendback.operators.ordering import running_totals


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn, and the role whose text counts towards the loss."""

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for marker in (self.opener, self.separator, self.closer):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    "a control string needs two characters or more, and no backslash"
                )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        suffix = F.lit(f"{self.closer}\n")
        return F.concat(F.lit(self.opener), role, F.lit(self.separator), text, suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role, text`` structs, or null if malformed."""

        def parse_segments(segments: Column) -> Column:
            turns = F.transform(
                F.slice(segments, 2, F.size(segments)), self._parse_turn
            )
            valid_turns = bind_once(
                turns, lambda arr: F.when(F.forall(arr, F.isnotnull), arr)
            )
            return F.when(segments[0] == "", valid_turns)

        return bind_once(F.split(formatted, re.escape(self.opener)), parse_segments)

    def escape(self, turn: Column) -> Column:
        """Return a turn's ``role`` and ``text`` at the lowest ``escaping`` level that round-trips.

        Level 0 changes nothing, 1 doubles backslashes, 2 also inserts a backslash into control
        strings, and 3 inserts one before every character and at the end.
        """
        role = turn["role"]
        text = turn["text"]
        markers = (self.opener, self.closer)
        levels = (
            (role, text),
            (_escape_backslashes(role), _escape_backslashes(text)),
            (
                _escape_markers(role, *markers, self.separator),
                _escape_markers(text, *markers),
            ),
            (_escape_all(role), _escape_all(text)),
        )

        def check_round_trip(attempt: Column) -> Column:
            parsed = self.parse(self.render(attempt["role"], attempt["text"]))
            return F.when(parsed == F.array(turn), attempt)

        attempts = (
            _turn_struct(*pair).withField("escaping", F.lit(n))
            for n, pair in enumerate(levels)
        )
        overlap_error = F.raise_error(
            F.lit("the control strings of this template overlap")
        )
        return F.coalesce(
            *(bind_once(attempt, check_round_trip) for attempt in attempts),
            overlap_error,
        )

    def _parse_turn(self, segment: Column) -> Column:
        role = F.substring_index(segment, self.separator, 1)
        remainder = F.substr(segment, F.length(role) + len(self.separator) + 1)

        def unescape_if_valid(raw: Column) -> Column:
            is_valid = self.render(raw["role"], raw["text"]) == F.concat(
                F.lit(self.opener), segment
            )
            return F.when(
                is_valid, _turn_struct(unescape(raw["role"]), unescape(raw["text"]))
            )

        return bind_once(
            _turn_struct(role, F.substring_index(remainder, self.closer, 1)),
            unescape_if_valid,
        )


def unescape(text: Column) -> Column:
    """Undo any level of escaping."""
    return F.regexp_replace(text, r"(?s)\\(.?)", "$1")


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    bytes_per_part: int = 8 << 20,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows into one row per ``conv_id`` and ``part``.

    Each output row has the ``formatted`` text, its turn count ``n_turns``, its escaped turn count
    ``n_escaped``, and ``loss_spans``: the zero-based ``start`` and the ``length``, in code points,
    of each text of the trained role. To bound task memory, a new part starts every
    ``turns_per_part`` turns and roughly every ``bytes_per_part`` bytes, regardless of the turn
    numbers. Concatenating a conversation's ``n_parts`` parts in ascending order gives its full text.

    Null roles and texts are treated as empty strings. Duplicate rows are kept as separate turns.
    Null turn numbers sort first, and ties are broken by role and text. Null ids are grouped into
    one conversation. Other columns are ignored, and empty input returns no rows.
    """
    source = F.col("source")
    escaped_df = _assign_parts(turns_df, turns_per_part, bytes_per_part).select(
        F.struct("chat.conv_id", "part", "n_parts").alias("key"),
        "turn",
        bind_once(source, template.escape).alias("escaped"),
        F.xxhash64(source).alias("source_hash"),
    )
    role = F.col("escaped.role")
    text = F.col("escaped.text")
    rendered = template.render(role, text)
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("turn", unescape(role), unescape(text))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    text_start = F.col("end") - F.length(text) - len(template.closer) - 1
    loss_span = F.struct(text_start.alias("start"), F.length(text).alias("length"))
    parts_df = (
        escaped_df.withColumn("end", F.sum(F.length(rendered)).over(cumulative_window))
        .groupBy("key")
        .agg(
            _collect_sorted(
                F.struct("end", rendered.alias("rendered"), "source_hash")
            ).alias("turns"),
            _collect_sorted(
                F.when(unescape(role) == template.trained_role, loss_span)
            ).alias("spans"),
            F.count_if(F.col("escaped.escaping") > 0).alias("n_escaped"),
        )
    )

    def assert_round_trip(formatted: Column) -> Column:
        parsed_hashes = F.transform(
            template.parse(formatted), lambda turn: F.xxhash64(turn)
        )
        error = F.raise_error(
            F.lit("turns that read back alone do not read back together")
        )
        return F.when(parsed_hashes == F.col("turns.source_hash"), formatted).otherwise(
            error
        )

    return parts_df.select(
        "key.*",
        bind_once(F.array_join("turns.rendered", ""), assert_round_trip).alias(
            "formatted"
        ),
        F.size("turns").cast("long").alias("n_turns"),
        "n_escaped",
        F.col("spans").alias("loss_spans"),
    )


def compute_chat_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    r"""Parse the output of ``format_chats`` and compute per-conversation checksums for auditing.

    ``turns_sha256`` covers role, ``\n``, text and ``\n`` of each parsed turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 digests cannot be merged,
    so multi-part conversations are reassembled first. Single-part ones are hashed without a shuffle.
    """

    def extract_loss_texts(formatted: Column) -> Column:
        return F.transform(
            "loss_spans",
            lambda span: unescape(
                F.substring(formatted, span["start"] + 1, span["length"])
            ),
        )

    def serialise_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed_df = parts_df.withColumn("turns", template.parse(F.col("formatted"))).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", serialise_turn), "").alias("all_turns"),
        F.array_join(bind_once(F.col("formatted"), extract_loss_texts), "").alias(
            "under_loss"
        ),
        F.length("formatted").alias("formatted_chars"),
    )
    text_cols = ("all_turns", "under_loss")
    count_cols = ("n_turns", "formatted_chars")
    reassembled_df = (
        parsed_df.filter(F.col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(
            _collect_sorted(F.struct("part", *text_cols)).alias("parts"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .withColumns({name: F.array_join(f"parts.{name}", "") for name in text_cols})
        .drop("parts")
    )
    single_part_df = parsed_df.filter(F.col("n_parts") == 1).select(
        reassembled_df.columns
    )
    return single_part_df.union(reassembled_df).select(
        "conv_id",
        "n_turns",
        F.sha2("all_turns", 256).alias("turns_sha256"),
        F.length("under_loss").cast("long").alias("loss_chars"),
        F.sha2("under_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _assign_parts(turns_df: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Assign a ``part`` to each turn, ranking only the turns of conversations over the limits."""
    df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        "turn",
        _turn_struct(text_or_empty("role"), text_or_empty("text")).alias("source"),
    )
    n_bytes = F.octet_length("source.role") + F.octet_length("source.text")
    is_long = ((F.count("*") > max_turns) | (F.sum(n_bytes) > max_bytes)).alias(
        "is_long"
    )
    long_chats = materialise_lookup(
        df.groupBy("chat").agg(is_long).filter("is_long"), ["chat"]
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if long_chats.n_bytes == 0:
        return df.withColumns(single_part_cols)

    # Add a unique row id so that many duplicate turns can still be spread across tasks.
    df = store(df.withColumn("serial", F.monotonically_increasing_id()))
    ranked_df = running_totals(
        join_lookups(df, long_chats, how="left_semi", spread_by="serial"),
        ["chat"],
        ["turn", "source", "serial"],
        {"turns": F.lit(1), "bytes": n_bytes},
    )
    part_by_turns = integer_quotient(F.col("running_turns") - 1, max_turns)
    part_by_bytes = integer_quotient(F.col("running_bytes") - n_bytes, max_bytes)
    split_df = store(
        ranked_df.select(*df.columns, (part_by_turns + part_by_bytes).alias("part"))
    )
    part_counts_df = split_df.groupBy("chat").agg(
        F.count_distinct("part").alias("n_parts")
    )
    long_df = join_lookups(
        split_df, materialise_lookup(part_counts_df, ["chat"]), spread_by="serial"
    )
    short_df = join_lookups(df, long_chats, how="left_anti", spread_by="serial")
    return short_df.withColumns(single_part_cols).unionByName(long_df)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _collect_sorted(value: Column) -> Column:
    return F.sort_array(F.collect_list(value))


def _escape_backslashes(text: Column) -> Column:
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def _escape_markers(text: Column, *markers: str) -> Column:
    """Insert a backslash after every backslash and after the first character of every marker."""
    lookahead = "|".join(re.escape(marker) for marker in ("\\", *markers))
    return F.regexp_replace(text, f"(?s)(?={lookahead}).", r"$0\\")


def _escape_all(text: Column) -> Column:
    return F.concat(F.regexp_replace(text, "(?s).", r"\\$0"), F.lit("\\"))
