"""Streaming jobs that maintain the current state of every order line."""

from pyspark.sql import DataFrame, SparkSession

from sendback.concurrency import call_concurrently
from sendback.operators import changes, exports
from sendback.shop import COMBINED_KEY
from sendback.sources.schemas import (
    EXPORT_LINES_SCHEMA,
    KNOWN_LINES_SCHEMA,
    LINE_UPDATES_SCHEMA,
    schema_to_ddl,
)
from sendback.sources.tables import Source
from sendback.streaming.jobs import CATCH_UP, Pace, follow
from sendback.streaming.store import Store, Table

EXPORTED_LINES = Table(
    "lines",
    f"known int, {schema_to_ddl(KNOWN_LINES_SCHEMA)}, record_id bigint",
    lambda df: changes.latest(df, COMBINED_KEY, ["record_id"]),
)
QUARANTINE = Table("quarantine", f"{schema_to_ddl(EXPORT_LINES_SCHEMA)}, reason string")

# Void messages are retained as tombstones, so an older message cannot restore a voided line.
MESSAGES = Table(
    "messages", schema_to_ddl(LINE_UPDATES_SCHEMA), changes.current_messages
)


def stream_ingest_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest CSV lines as they arrive, quarantining invalid ones and deduplicating re-sent ones.

    The result contains the most recently loaded valid record for each input and line id. Each
    rejected line is stored once in ``QUARANTINE``.
    """
    raw_lines_df = pace.read(spark, source, "export_lines")
    return follow(raw_lines_df, _ingest_batch, output, pace).read(EXPORTED_LINES)


def stream_upsert_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert order lines from a change feed with late, duplicate and out-of-order messages.

    The latest change takes precedence regardless of arrival order. Voided lines are excluded from
    the result until a newer message reinstates them.
    """
    messages_df = pace.read(spark, source, "line_updates")
    return read_current_lines(follow(messages_df, _upsert_messages, output, pace))


def read_current_lines(store: Store) -> DataFrame:
    """Read the non-voided lines from the store written by ``stream_upsert_lines``."""
    return (
        store.read(MESSAGES)
        .filter("not voided")
        .select(*KNOWN_LINES_SCHEMA.names, "update_id")
    )


def _ingest_batch(store: Store, batch: DataFrame) -> None:
    parsed_df = exports.parse_once(batch)
    valid_df = parsed_df.filter(exports.is_accepted()).select(
        "known", *KNOWN_LINES_SCHEMA.names, "record_id"
    )
    call_concurrently(
        store.spark,
        lambda: store.upsert(EXPORTED_LINES, EXPORTED_LINES.combine(valid_df)),
        lambda: store.upsert(QUARANTINE, exports.rejected_lines(parsed_df)),
    )


def _upsert_messages(store: Store, batch: DataFrame) -> None:
    store.upsert(MESSAGES, changes.current_messages(batch))
