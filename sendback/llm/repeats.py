"""Exact substring deduplication: use suffix arrays to remove passages seen earlier in the corpus.

A suffix array of the whole corpus does not fit on one machine. Suffixes are therefore partitioned
by the anchor of their first ``window`` bytes (see ``anchors``), which co-locates identical windows,
and each block of anchors gets its own suffix array:

1. Shuffle only the anchors. A segment whose anchor is unique in the corpus contains no duplicates.
2. Fetch the bytes of the remaining (candidate) segments and deduplicate them, keeping the earliest.
3. Sort the suffixes of each block. The longest common prefix (LCP) array delimits the groups of
   identical windows, and the earliest window in each group is kept.
4. Merge the remaining windows of the candidate segments into duplicate spans per document.

Hashes are used only for partitioning. Windows are compared for equality on their bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.llm.anchors import MIN_WINDOW, anchored_segments
from sendback.llm.batches import byte_view, concatenated_ranges
from sendback.llm.columns import (
    bind_once,
    document_key,
    text_or_empty,
    unique_column_name,
)
from sendback.llm.suffix_array import compute_lcp_array, sort_suffixes
from sendback.llm.tables import repartition_small_input, store, stored
from sendback.operators.sizing import shuffle_partition_count

_KEY_COLUMNS = ["doc_id", "text_hash"]
_KEY_SCHEMA = "doc_id long, text_hash int"


def find_repeats(
    docs: DataFrame,
    window: int = 100,
    block_bytes: int = 512 << 10,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Add an ``output`` column of maximal byte spans ``start, end`` that duplicate earlier text.

    A byte is in a span if it is covered by a substring of ``window`` UTF-8 bytes that also starts
    earlier: in a document with a smaller id, or at a lower offset in the same one. Substrings never
    cross documents. ``block_bytes`` sets the size of each suffix array and does not affect results.

    Null, empty and short texts have no spans. Duplicate rows count as one document, and each gets
    that document's spans. Different texts with the same id are ordered by hash. Rows with a null id
    are excluded from matching. An existing ``output`` column is replaced.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"window must be at least {MIN_WINDOW} bytes")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    keyed_docs = docs.withColumn(key_col, document_key(doc_id, text))
    texts = keyed_docs.select(
        f"{key_col}.*", text_or_empty(text).cast("binary").alias("data")
    )
    spans = _find_repeated_spans(
        texts.filter(F.isnotnull("doc_id")), window, block_bytes
    )
    return (
        keyed_docs.join(
            spans.select(F.struct(*_KEY_COLUMNS), "spans").toDF(key_col, spans_col),
            key_col,
            "left",
        )
        .withColumn(output, F.coalesce(spans_col, F.array()))
        .drop(*{key_col, spans_col} - {output})
    )


def remove_repeats(
    docs: DataFrame, window: int = 100, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, dropping fully covered documents.

    A character partially covered by a span is removed entirely. Texts without spans, including
    null and empty ones, are unchanged.
    """
    repeats_col = unique_column_name(docs, "repeats")
    has_no_repeats = F.size(repeats_col) == 0
    retained_slices = F.transform(
        _slices_outside_spans(F.col(text), F.col(repeats_col)), _trim_partial_characters
    )
    return (
        find_repeats(docs, window, doc_id=doc_id, text=text, output=repeats_col)
        .filter(
            has_no_repeats
            | (count_span_bytes(F.col(repeats_col)) < F.octet_length(text))
        )
        .withColumn(
            text,
            F.when(has_no_repeats, F.col(text)).otherwise(
                F.array_join(retained_slices, "")
            ),
        )
        .drop(repeats_col)
    )


def count_span_bytes(spans: Column) -> Column:
    """Return the total number of bytes in the spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the exact bytes of a text outside the spans. The result may not be valid UTF-8."""
    return F.array_join(_slices_outside_spans(text, spans), "").cast("binary")


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    def extract_slice(data: Column, index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    indices = F.sequence(F.lit(0), F.size(spans))
    return bind_once(
        text.cast("binary"),
        lambda data: F.transform(indices, lambda i: extract_slice(data, i)),
    )


def _trim_partial_characters(piece: Column) -> Column:
    """Trim incomplete UTF-8 sequences, of up to three bytes each, from both ends."""
    data = piece.cast("binary")
    trim_lengths = sorted(product(range(4), repeat=2), key=sum)
    candidates = (
        F.substring(data, head + 1, F.length(data) - head - tail)
        for head, tail in trim_lengths
    )
    validated = (
        F.try_validate_utf8(candidate.cast("string")) for candidate in candidates
    )
    return F.coalesce(*validated, F.make_valid_utf8(piece))


@stored
def _find_repeated_spans(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any.

    A set of windows is represented by its boundaries (the ``edge`` column): the offsets at which
    its runs start or stop. First occurrences are a subset of the candidates, so the boundaries of
    the duplicates are the symmetric difference of the two boundary sets.
    """
    candidates = store(_find_candidate_segments(texts, window))
    distinct_segments = _deduplicate_candidate_segments(candidates, texts, window)
    first_boundaries = _find_first_occurrences(
        _split_skewed_anchors(distinct_segments, window, block_bytes),
        window,
        block_bytes,
    )

    starts = F.col("segments.start")
    stops = F.transform(
        "segments", lambda segment: segment["start"] + segment["n_windows"]
    )
    candidate_boundaries = F.concat(
        F.array_except(starts, stops), F.array_except(stops, starts)
    )
    return (
        candidates.select(*_KEY_COLUMNS, F.explode(candidate_boundaries).alias("edge"))
        .unionByName(first_boundaries)
        .groupBy(*_KEY_COLUMNS, "edge")
        .count()
        .filter(F.col("count") % 2 == 1)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .select(
            *_KEY_COLUMNS, _boundaries_to_spans(F.col("edges"), window).alias("spans")
        )
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``segments`` whose anchor occurs more than once in the corpus."""
    segments = repartition_small_input(texts).mapInArrow(
        partial(_split_into_segments, window=window),
        f"{_KEY_SCHEMA}, salt int, n_windows int, start int, anchor long",
    )
    anchor_count = F.count("*").over(
        Window.partitionBy("anchor", F.greatest("salt", F.lit(0)))
    )
    segment = F.struct("start", "n_windows", "anchor")
    return (
        segments.withColumn("n_sharing", anchor_count)
        .filter((F.col("n_sharing") > 1) | (F.col("salt") != 0))
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(segment)).alias("segments"))
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. A nonzero ``salt`` marks candidates detected within the batch.

    When segments in a batch share an anchor, only the first (salt -1) must be co-located with those
    from other batches. The rest get distinct salts, so a frequent anchor does not become a hot key.
    """
    for batch in batches:
        if (segments := anchored_segments(*byte_view(batch["data"]), window)) is None:
            continue
        _, first_indices, counts = np.unique(
            segments.anchor, return_index=True, return_counts=True
        )
        salt = np.arange(1, len(segments.anchor) + 1, dtype=np.int32)
        salt[first_indices] = np.where(
            (counts > 1) | segments.is_periodic[first_indices], -1, 0
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(segments.row) for name in _KEY_COLUMNS},
                "salt": salt,
                "n_windows": segments.n_windows,
                "start": segments.start,
                "anchor": segments.anchor,
            }
        )


@stored
def _deduplicate_candidate_segments(
    suspects: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the first occurrence of each candidate segment, with the ``data`` its windows cover.

    Adjacent segments overlap, so they compress well in Parquet. Materialising them between the two
    shuffles prevents the texts and the segments from using disk space at the same time.
    """

    def attach_bytes(data: Column, segment: Column) -> Column:
        segment_bytes = F.substring(
            data, segment["start"] + 1, segment["n_windows"] + (window - 1)
        )
        return segment.dropFields("n_windows").withField("data", segment_bytes)

    segments_with_data = bind_once(
        F.col("data"),
        lambda data: F.transform("segments", lambda s: attach_bytes(data, s)),
    )
    return _keep_earliest_segments(
        store(
            texts.join(suspects, _KEY_COLUMNS).select(
                *_KEY_COLUMNS, F.inline(segments_with_data)
            )
        )
    )


def _keep_earliest_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping the earliest. Uses map-side aggregation before the shuffle."""
    earliest = F.min(F.struct(*_KEY_COLUMNS, "start")).alias("first")
    return (
        segments.groupBy("anchor", "data")
        .agg(earliest)
        .select("first.*", "anchor", "data")
    )


def _split_skewed_anchors(
    segments: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Split skewed anchors whose segments exceed the block size, such as those of boilerplate.

    Their segments are exploded into single windows, each re-anchored by a hash of all its bytes.
    """
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("data")).alias("n_bytes")
    )
    skewed_anchors = store(
        anchor_sizes.filter(F.col("n_bytes") > block_bytes).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return segments
    shift = F.col("shift")
    single_windows = (
        segments.join(skewed_anchors, "anchor", "left_semi")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.length("data") - window)))
        .withColumns(
            {
                "start": F.col("start") + shift,
                "data": F.substring("data", shift + 1, window),
            }
        )
        .withColumn("anchor", F.xxhash64("data"))
    )
    return segments.join(skewed_anchors, "anchor", "left_anti").unionByName(
        store(_keep_earliest_segments(single_windows))
    )


def _find_first_occurrences(
    segments: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return the run boundaries of the windows that have no earlier duplicate."""
    n_blocks = (
        segments.agg(F.sum(F.length("data"))).first()[0] or 0
    ) // block_bytes + 1

    def find_block_boundaries(block: pa.Table) -> pa.Table:
        return _find_first_occurrence_boundaries(block, window)

    return (
        segments.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(n_blocks)))
        .repartition(shuffle_partition_count(segments.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(find_block_boundaries, f"{_KEY_SCHEMA}, edge int")
    )


def _find_first_occurrence_boundaries(block: pa.Table, window: int) -> pa.Table:
    # Sort in corpus order so the lowest offset among identical windows is the first occurrence.
    block = block.sort_by([(name, "ascending") for name in (*_KEY_COLUMNS, "start")])
    data, offsets = byte_view(block["data"].combine_chunks())
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concatenated_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    ] = True

    suffix_array = sort_suffixes(data, is_window_start, window)
    group_starts = np.flatnonzero(
        compute_lcp_array(data, suffix_array, window) < window
    )
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, group_starts)] = True

    boundaries = np.flatnonzero(np.diff(is_first, prepend=False))
    rows = np.searchsorted(offsets, boundaries, "right") - 1
    doc_offsets = boundaries - offsets[rows] + block["start"].to_numpy()[rows]
    return (
        block.select(_KEY_COLUMNS)
        .take(rows)
        .append_column("edge", pa.array(doc_offsets, pa.int32()))
    )


def _boundaries_to_spans(boundaries: Column, window: int) -> Column:
    """Convert the sorted boundaries of window runs into the maximal byte spans they cover."""

    def is_span_boundary(boundary: Column, index: Column) -> Column:
        neighbour = F.get(
            boundaries, F.when(index % 2 == 0, index - 1).otherwise(index + 1)
        )
        return F.isnull(neighbour) | (F.abs(neighbour - boundary) >= window)

    def build_span(span_bounds: Column, index: Column) -> Column:
        return F.struct(
            span_bounds[index].alias("start"),
            (span_bounds[index + 1] + (window - 1)).alias("end"),
        )

    return bind_once(
        F.filter(boundaries, is_span_boundary),
        lambda span_bounds: F.transform(
            F.sequence(F.lit(0), F.size(span_bounds) - 1, F.lit(2)),
            lambda index: build_span(span_bounds, index),
        ),
    )
