"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming distance search."""

import math
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import sum_or_zero
from sendback.llm.batches import slice_rows_by_size
from sendback.llm.columns import (
    ascii_lower,
    typed_literal,
    document_key,
    word_shingles,
    text_or_empty,
    unique_column_name,
    split_words,
)
from sendback.llm.components import connected_components
from sendback.llm.tables import (
    repartition_small_input,
    store,
    stored,
    materialise_lookup,
)
from sendback.operators.lookups import Lookup, join_lookups
from sendback.operators.sizing import shuffle_partition_count

MAX_DISTANCE = 6

_FINGERPRINT_BITS = 64
_HASHES_PER_CHUNK = 1 << 18
_HUBS_PER_TASK = 1_000_000

# Approximate shuffle size of one variant, and the minimum shuffle budget of a pass.
_VARIANT_BYTES = 11
_MIN_PASS_BYTES = 128 << 20

# A variant is assigned to a pass by the XOR of its four 16-bit quarters.
_QUARTER_BIT_OFFSETS = (0, 16, 32, 48)
_MAX_PASSES = 1 << 16


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``key``, text size ``n_bytes`` and 64-bit SimHash ``fingerprint``.

    The text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is 1 if it is set
    in the XXH64 hash of more than half of the word shingles, counting duplicates. A text with no
    words has fingerprint 0.
    """
    words_df = repartition_small_input(docs).select(
        document_key(doc_id, text).alias("key"),
        F.octet_length(text_or_empty(text)).alias("n_bytes"),
        split_words(ascii_lower(text_or_empty(text))).alias("words"),
    )
    hashes = F.transform(
        word_shingles(F.col("words"), shingle_words),
        lambda shingle: F.xxhash64(shingle),
    )
    fingerprint = F.arrow_udf(_majority_bits, "long")(hashes)
    return words_df.select("key", "n_bytes", fingerprint.alias("fingerprint"))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Null and empty texts have fingerprint 0 and are matched
    like any other. Duplicate input rows produce duplicate output rows. Rows with a null id are
    clustered too, but ``component_id`` is null only if every id in the component is null. Empty
    input produces empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    return components.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per ``simhash_groups`` component, with all of its columns.

    The row with the minimum id is kept, once even if it is duplicated. Dropped and duplicated keys
    are computed from the fingerprints. If they are small enough to broadcast, only the texts of
    duplicated rows are shuffled. Otherwise all texts are shuffled once.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    components = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    is_dropped = ~F.bool_or(F.col("key") == F.col("keeper"))
    is_duplicated = F.count("*") > 1
    key_flags = components.groupBy("key").agg(
        is_dropped.alias("goes"), is_duplicated.alias("repeats")
    )
    key_flags = store(key_flags.filter("goes OR repeats"))
    dropped_keys, duplicated_keys = (
        materialise_lookup(
            key_flags.filter(flag).select("key.*"), ["doc_id", "text_hash"]
        )
        for flag in ("goes", "repeats")
    )

    def join_on_key(df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
        keys = lookup.table.select(F.struct(*lookup.keys).alias(key_col))
        return df.join(keys.hint(lookup.strategy), key_col, how)

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        return (
            df.withColumn(row_number_col, row_number)
            .filter(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )

    keyed = docs.withColumn(key_col, document_key(doc_id, text))
    if duplicated_keys.n_bytes == 0:
        deduplicated = keyed
    elif duplicated_keys.strategy == "broadcast":
        duplicates = join_on_key(keyed, duplicated_keys, "left_semi")
        deduplicated = join_on_key(keyed, duplicated_keys, "left_anti").union(
            deduplicate_by_key(duplicates)
        )
    else:
        deduplicated = deduplicate_by_key(keyed)
    return join_on_key(deduplicated, dropped_keys, "left_anti").drop(key_col)


def estimate_pass_count(n_fingerprints: int, max_distance: int, text_bytes: int) -> int:
    """Estimate the passes needed to keep ``find_hamming_edges`` disk usage within the text size."""
    radius = max_distance // 2
    ball_size = sum(
        math.comb(_FINGERPRINT_BITS, n_flips) for n_flips in range(radius + 1)
    )
    n_extra_variants = max_distance % 2 * math.comb(_FINGERPRINT_BITS // 2, radius + 1)
    shuffle_bytes = n_fingerprints * (2 * ball_size + n_extra_variants) * _VARIANT_BYTES
    min_passes = shuffle_bytes / max(_MIN_PASS_BYTES, text_bytes)
    return min(2 ** math.ceil(math.log2(max(1, min_passes))), _MAX_PASSES)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, n_passes: int = 2
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``max_distance``.

    Each fingerprint emits every variant within half the distance, its *Hamming ball*, so two close
    fingerprints collide on a variant between them. An odd distance needs one extra bit flip on one
    side. Most of the differing bits are set on one of the two sides, so it is enough to emit the
    extra variants that only clear bits, which is about a quarter of them.

    All fingerprints that collide on a variant are within range of any fingerprint whose ball
    contains it. Each gets an edge to the smallest of those, the *hub*, so n colliding fingerprints
    produce n - 1 edges rather than all pairs. There are no hot keys, because few distinct values
    are close enough to produce the same variant.

    The variants are shuffled in ``n_passes`` sequential passes to limit disk usage. A variant's
    pass index is the XOR of the indices of its fingerprint and its flip mask, so each pass can
    select only the masks it needs and no variant is generated twice.
    """
    if n_passes.bit_count() != 1 or not 1 <= n_passes <= _MAX_PASSES:
        raise ValueError(f"n_passes must be a power of two, up to {_MAX_PASSES}")
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    radius = max_distance // 2
    ball_masks = _generate_flip_masks(radius)
    probe_masks = _generate_flip_masks(max_distance - radius)
    n_hubs = fingerprints.count() * len(ball_masks) // n_passes
    n_tasks = max(
        shuffle_partition_count(fingerprints.sparkSession), n_hubs // _HUBS_PER_TASK
    )
    fingerprint = F.col("fingerprint")
    mask = F.col("mask")
    xor_folded = reduce(
        Column.bitwiseXOR,
        (F.shiftright(fingerprint, shift) for shift in _QUARTER_BIT_OFFSETS),
    )

    def generate_variants(masks: list[int], pass_index: int) -> DataFrame:
        masks_by_pass = [[] for _ in range(n_passes)]
        for flip_mask in masks:
            masks_by_pass[
                reduce(xor, (flip_mask >> shift for shift in _QUARTER_BIT_OFFSETS))
                % n_passes
            ].append(flip_mask)
        mask_group = (
            xor_folded.bitwiseXOR(pass_index).bitwiseAND(n_passes - 1).cast("int")
        )
        pass_masks = typed_literal(masks_by_pass, "array<array<long>>")[mask_group]
        return (
            fingerprints.repartition(n_tasks, "fingerprint")
            .select(fingerprint, F.explode(pass_masks).alias("mask"))
            .filter(
                (F.bit_count(mask) <= radius) | (fingerprint.bitwiseAND(mask) == mask)
            )
            .select(fingerprint.bitwiseXOR(mask).alias("variant"), fingerprint)
            .repartition(n_tasks, "variant")
        )

    def find_collisions(pass_index: int) -> DataFrame:
        hubs = (
            generate_variants(ball_masks, pass_index)
            .groupBy("variant")
            .agg(F.min(fingerprint).alias("hub"))
        )
        collisions = generate_variants(probe_masks, pass_index).join(
            hubs.hint("shuffle_hash"), "variant"
        )
        return store(
            collisions.filter(fingerprint != F.col("hub"))
            .select("hub", fingerprint)
            .distinct()
        )

    pairs = reduce(DataFrame.union, map(find_collisions, range(n_passes))).toDF(
        "left", "right"
    )
    return pairs.filter(
        F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    )


@stored
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper``, its component's canonical key."""
    fingerprints = store(fingerprint_documents(docs, shingle_words, doc_id, text))
    # Deduplicate first, so any number of identical documents enters the search as one fingerprint.
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    text_bytes = fingerprints.agg(sum_or_zero("n_bytes")).first()[0]
    n_passes = estimate_pass_count(distinct.count(), max_distance, text_bytes)
    edges = find_hamming_edges(distinct.select("fingerprint"), max_distance, n_passes)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    connected = distinct.join(roots, "fingerprint")
    canonical_by_root = materialise_lookup(
        connected.groupBy("root").agg(F.min("first").alias("linked")), ["root"]
    )
    roots_with_canonical = join_lookups(
        roots, canonical_by_root, spread_by="fingerprint"
    )
    canonical_by_fingerprint = distinct.join(
        roots_with_canonical, "fingerprint", "left"
    ).select("fingerprint", F.coalesce("linked", "first")["key"].alias("keeper"))
    lookup = materialise_lookup(canonical_by_fingerprint, ["fingerprint"])
    return join_lookups(fingerprints.drop("n_bytes"), lookup, spread_by="key")


def _generate_flip_masks(max_flips: int) -> list[int]:
    """Return every 64-bit mask with at most ``max_flips`` bits set, as signed longs."""
    bits = [1 << position for position in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << _FINGERPRINT_BITS - 1)
    ]
    return [
        sum(subset)
        for n_flips in range(max_flips + 1)
        for subset in combinations(bits, n_flips)
    ]


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """For each list of 64-bit hashes, return the bits that are set in more than half of them."""
    sizes = hash_lists.value_lengths().to_numpy().astype(np.int64)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = np.zeros((len(sizes), 8, 8))
    for rows in slice_rows_by_size(sizes + 256, _HASHES_PER_CHUNK):
        hash_bytes = hash_lists[rows].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        n_rows = len(sizes[rows])
        row_offsets = np.repeat(256 * np.arange(n_rows), sizes[rows])
        for byte_index in range(8):
            histograms = np.bincount(
                row_offsets + hash_bytes[:, byte_index], minlength=256 * n_rows
            )
            bit_counts[rows, byte_index] = (
                histograms.reshape(n_rows, 256) @ byte_to_bits
            )
    majority = 2 * bit_counts.reshape(-1, _FINGERPRINT_BITS) > sizes[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    )
