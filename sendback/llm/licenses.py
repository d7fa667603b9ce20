"""Detect license notices in documents using MinHash LSH over sliding windows.

Texts and templates are tokenized into shingles of lower-cased words. Templates are split into short
chunks (``piece``), and windows overlap enough that any chunk fits entirely within one. A passage
that contains a given fraction of a template's shingles contains at least that fraction of some
chunk. This gives a lower bound on the Jaccard similarity of that chunk and a window, which
determines the number of LSH bands. When a window collides with a chunk in any band and meets the
containment threshold, the surrounding passage is verified exactly against the full template.
Related licenses share most of their wording, so only the most specific overlapping match is kept.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import integer_quotient
from sendback.llm.columns import (
    bind_once,
    create_literal_df,
    word_shingles,
    text_or_empty,
)
from sendback.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from sendback.llm.tables import repartition_small_input, store

# The templates and their band index are broadcast, which is safe up to this many index rows.
MAX_INDEX_ROWS = 5_000_000

# A rights reservation within this many words of a license match is treated as part of that license.
RESERVATION_WORDS = 25


@dataclass(frozen=True)
class ScanSettings:
    """Match thresholds and the allowed LSH false-negative rate. Lengths are in shingles."""

    shingle_words: int = 3
    min_containment: float = 0.8
    miss_chance: float = 1e-4
    rows_per_band: int = 1
    window: int = 8
    stride: int = 4

    def __post_init__(self) -> None:
        if (
            min(
                self.shingle_words,
                self.rows_per_band,
                self.stride,
                self.window - self.stride,
            )
            < 1
        ):
            raise ValueError(
                "lengths must be at least 1, and windows longer than their stride"
            )
        if not (0 < self.min_containment <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("min_containment and miss_chance must lie between 0 and 1")

    @property
    def piece(self) -> int:
        """The maximum chunk length, in shingles, that is guaranteed to fit within one window."""
        return self.window - self.stride + 1

    def least_similarity(self, chunk_size: int) -> float:
        """Return the minimum Jaccard similarity of a chunk and a window at ``min_containment``."""
        min_overlap = math.ceil(round(self.min_containment * chunk_size, 9))
        return min_overlap / (self.window + chunk_size - min_overlap)

    def bands_for(self, chunk_size: int) -> int:
        """Return the number of bands needed to keep false negatives within ``miss_chance``."""
        collision_prob = self.least_similarity(chunk_size) ** self.rows_per_band
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses``, ``containments`` and ``kinds``.

    Containment is the fraction of a template's distinct shingles found in a passage at most 25%
    longer than the template. Notices must reach ``min_containment``; other kinds must match in
    full. A match's ``evidence`` is its matched shingle count minus its missing shingle count. A
    match is dropped if one with higher evidence includes its middle shingle, and ties are all kept.
    Each license is reported with its best match. Texts are scanned in full, and only candidate
    passages are shuffled.

    Null and empty texts have no licenses, and empty input returns no rows. Rows with the same id,
    including null, are treated as one document with the union of their licenses. Other columns are
    ignored.
    """
    tokenized_docs = repartition_small_input(docs).select(
        F.struct(F.col(doc_id).alias("doc_id"), F.hash(text_or_empty(text))).alias(
            "key"
        ),
        _words(text_or_empty(text)).alias("words"),
    )
    templates_df = store(_build_template_table(docs.sparkSession, templates, settings))
    passages = _retrieve_candidate_passages(tokenized_docs, templates_df, settings)
    specific_matches = _keep_most_specific_matches(
        store(_verify_candidates(passages, settings))
    )
    matches = (
        specific_matches.groupBy("key.doc_id", "license")
        .agg(F.max(F.struct("evidence", "containment", "kind")).alias("best"))
        .select(
            "doc_id",
            F.struct("license", "best.containment", "best.kind").alias("match"),
        )
    )
    return (
        matches.unionByName(
            docs.select(F.col(doc_id).alias("doc_id")), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .select("doc_id", "matches.license", "matches.containment", "matches.kind")
        .toDF("doc_id", "licenses", "containments", "kinds")
    )


def _retrieve_candidate_passages(
    tokenized_docs: DataFrame, templates_df: DataFrame, settings: ScanSettings
) -> DataFrame:
    """Return LSH candidate templates, each with a ``passage`` and its ``first_word`` offset.

    Offsets are aligned to a coarse grid, so the many collisions within one notice deduplicate to a
    few passages.
    """
    band_index, n_bands = _build_band_index(templates_df, settings)
    windows = _hash_shingle_windows(
        tokenized_docs, settings.window, settings.stride, settings
    )
    overlap = F.size(F.array_intersect("piece", F.array(*_get_hash_columns(windows))))
    span = F.col("span")
    first_word = F.greatest(
        (integer_quotient(F.col("start"), span) - 1) * span, F.lit(0)
    ).cast("int")
    passage = F.slice(
        "words", first_word + 1, 3 * span + settings.window + settings.shingle_words
    )
    return (
        _with_band_keys(windows, n_bands, settings)
        .join(F.broadcast(band_index), "band_key")
        .filter(overlap / F.size("piece") >= settings.min_containment)
        .select("key", "template", first_word, F.array_join(passage, " "))
        .toDF("key", "template", "first_word", "passage")
        .distinct()
        .join(F.broadcast(templates_df.drop("words")), "template")
    )


def _verify_candidates(passages: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return every match starting at a template shingle, with its hit positions in ``places``."""
    shingles = bind_once(
        F.split("passage", " "),
        lambda tokens: word_shingles(tokens, settings.shingle_words),
    )
    shingle_ids = F.transform(
        shingles, lambda shingle: F.array_position("shingles", shingle)
    )
    metadata_cols = ("key", "template", "license", "kind", "span", "n_shingles")
    hits = (
        passages.select(
            *metadata_cols,
            "first_word",
            F.posexplode(shingle_ids).alias("place", "shingle"),
        )
        .filter(F.col("shingle") > 0)
        .select(
            *metadata_cols,
            (F.col("first_word") + F.col("place")).alias("first"),
            "shingle",
        )
        .distinct()
    )
    # Range frames need constant bounds, so scale positions by the span plus a half-word margin.
    scaled_position = F.col("first") / (F.col("span") + 0.5)
    span_window = (
        Window.partitionBy("key", "template")
        .orderBy(scaled_position)
        .rangeBetween(0, 1)
    )
    n_found = F.col("n_found")
    n_shingles = F.col("n_shingles")
    threshold = F.when(F.col("kind") == "notice", settings.min_containment).otherwise(
        1.0
    )
    return (
        hits.withColumn("n_found", F.size(F.collect_set("shingle").over(span_window)))
        .withColumn("places", F.collect_list("first").over(span_window))
        .withColumns(
            {
                "containment": n_found / n_shingles,
                "evidence": n_found - (n_shingles - n_found),
            }
        )
        .filter(F.col("containment") >= threshold)
    )


def _keep_most_specific_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose middle shingle also belongs to a match with higher ``evidence``."""
    radius = RESERVATION_WORDS
    nearby_window = (
        Window.partitionBy("key").orderBy("place").rangeBetween(-radius, radius)
    )
    evidence_by_position = (
        matches.withColumn("place", F.explode("places"))
        .groupBy("key", "place")
        .agg(F.max("evidence").alias("here"))
        .withColumn("nearby", F.max("here").over(nearby_window))
    )
    max_evidence = F.when(F.col("kind") == "reservation", F.col("nearby")).otherwise(
        F.col("here")
    )
    return (
        matches.withColumn("place", F.get("places", F.shiftright(F.size("places"), 1)))
        .join(evidence_by_position, ["key", "place"])
        .filter(F.col("evidence") == max_evidence)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    records = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    words = _words(F.col("text"))
    shingles = F.array_distinct(
        bind_once(words, lambda tokens: word_shingles(tokens, settings.shingle_words))
    )
    schema = "template int, license string, kind string, text string"
    return create_literal_df(spark, records, schema).select(
        "template",
        "license",
        "kind",
        words.alias("words"),
        integer_quotient(5 * F.size(words), 4).cast("int").alias("span"),
        shingles.alias("shingles"),
        F.size(shingles).alias("n_shingles"),
    )


def _build_band_index(
    templates_df: DataFrame, settings: ScanSettings
) -> tuple[DataFrame, int]:
    """Return the LSH index from ``band_key`` to template chunks, and the number of bands needed."""
    windows = _hash_shingle_windows(
        templates_df.drop("shingles"), settings.piece, settings.piece, settings
    )
    chunks = store(
        windows.withColumn(
            "piece", F.array_distinct(F.array(*_get_hash_columns(windows)))
        )
    )
    chunk_sizes, n_chunks, min_words = chunks.agg(
        F.collect_set(F.size("piece")), F.count("*"), F.min(F.size("words"))
    ).first()
    if not n_chunks or min_words < settings.shingle_words:
        raise ValueError(f"give templates of at least {settings.shingle_words} words")
    n_bands = max(map(settings.bands_for, chunk_sizes))
    if n_chunks * n_bands > MAX_INDEX_ROWS:
        raise ValueError(
            "too many templates to broadcast; scan with a part of them at a time"
        )
    banded = _with_band_keys(chunks, n_bands, settings)
    return banded.select("band_key", "template", "span", "piece").distinct(), n_bands


def _hash_shingle_windows(
    texts: DataFrame, length: int, stride: int, settings: ScanSettings
) -> DataFrame:
    """Split ``words`` into one row per window of ``length`` shingles, with ``start`` and hashes.

    A window that extends past the end is padded with the last shingle. Hashes are separate columns
    rather than an array, which keeps the MinHash computation in whole-stage codegen.
    """
    last_start = F.greatest(F.size("words") - settings.shingle_words, F.lit(0))

    def hash_shingle(offset: int) -> Column:
        first_word = F.least(F.col("start") + offset, last_start)
        return F.hash(
            *(F.get("words", first_word + n) for n in range(settings.shingle_words))
        )

    windows = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    return windows.withColumns(
        {f"hash_{offset}": hash_shingle(offset) for offset in range(length)}
    )


def _get_hash_columns(windows: DataFrame) -> list[str]:
    return [name for name in windows.columns if name.startswith("hash_")]


def _with_band_keys(
    windows: DataFrame, n_bands: int, settings: ScanSettings
) -> DataFrame:
    """Return one row per window and band, keyed by a hash of the band number and its MinHashes."""
    band = F.col("band")
    hash_cols = _get_hash_columns(windows)
    min_hashes = (
        F.least(
            *(F.hash(band * settings.rows_per_band + row, name) for name in hash_cols)
        )
        for row in range(settings.rows_per_band)
    )
    banded = windows.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    return banded.withColumn("band_key", F.xxhash64(band, *min_hashes))
