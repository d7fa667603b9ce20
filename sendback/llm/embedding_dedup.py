"""Near-duplicate embedding detection using an exact, tiled cosine similarity self-join.

Unit vectors are rotated onto their principal axes so that the leading coordinates carry the most
information. After a partial dot product, the contribution of the remaining coordinates is at most
the product of their norms (Cauchy-Schwarz). A pair is pruned as soon as this upper bound falls
below the threshold, so there are no false negatives.

Vectors are sorted along the first axis and split into *blocks*. Each pair of blocks that is close
enough on that axis to contain a match is one work unit. Blocks are large, so that each vector is
shuffled to few work units, and a task compares them in *tiles* small enough to fit in the CPU
cache. A work unit emits one row per matched vector rather than per pair, so a large cluster of
near-duplicates adds comparisons without inflating the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.functions.arithmetic import integer_quotient
from sendback.llm.components import connected_components, find_local_roots
from sendback.llm.tables import store, stored, materialise_lookup
from sendback.llm.vectors import as_matrix, get_vector_dimensions, deduplicate_vectors
from sendback.operators.lookups import join_lookups
from sendback.operators.ordering import with_rank
from sendback.operators.sizing import shuffle_partition_count

# Cumulative fractions of the coordinates after which the upper bound is checked.
_PRUNING_STAGE_FRACTIONS = (0.25, 0.5, 1.0)


class Tile(NamedTuple):
    """A batch of ``vectors``, their work unit row indices (``places``) and first-axis ``span``.

    Each matrix in ``stages`` holds the principal coordinates between two pruning checks, followed
    by the norm of all later coordinates, then the norm of both sets combined.
    """

    places: np.ndarray
    vectors: np.ndarray
    stages: list[np.ndarray]
    span: tuple[float, float]

    @classmethod
    def of(cls, indices: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> "Tile":
        """Build a tile, projecting its vectors onto the axes once for reuse in all comparisons."""
        vectors = _rescale_vectors(vectors)
        projected = _l2_normalise(vectors) @ axes
        offsets = [
            0,
            *(math.ceil(fraction * len(axes)) for fraction in _PRUNING_STAGE_FRACTIONS),
        ]
        suffix_norms = {offset: _l2_norms(projected[:, offset:]) for offset in offsets}
        stages = [
            np.column_stack(
                [projected[:, start:end], suffix_norms[end], suffix_norms[start]]
            ).astype(np.float32)
            for start, end in pairwise(offsets)
        ]
        return cls(
            indices, vectors, stages, (projected[:, 0].min(), projected[:, 0].max())
        )


@stored
def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    tile_rows: int = 1024,
    block_bytes: int = 8 << 20,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id, n_links, component_id, kept`` for every id.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and
    their ``within`` values are equal and non-null. ``component_id`` is the smallest id in the
    connected component, and that vector is marked ``kept``. ``tile_rows`` and ``block_bytes`` bound
    task memory and do not affect the results.

    Only vectors of the same dimension are compared. Null vectors, zero vectors and vectors with a
    null or non-finite element are never linked. Rows are deduplicated by id, and rows with a null
    id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    group = F.col(within) if within else F.lit(0)
    vectors_df = store(deduplicate_vectors(embeddings, vec_id, embedding, group=group))

    # Collapse exact duplicates into one node, keyed by their smallest id, to compare them only once.
    distinct_df = store(
        vectors_df.dropna(subset=["group", "vector"])
        .groupBy("group", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    matches_by_dimension = (
        _compare_blocks(distinct_df, dimension, threshold, tile_rows, block_bytes)
        for dimension in get_vector_dimensions(distinct_df, "vector", min_rows=2) or [1]
    )
    matches_df = reduce(DataFrame.union, map(store, matches_by_dimension))
    degrees_df = matches_df.groupBy("node").agg(F.sum("n_others").alias("n_others"))
    roots_df = connected_components(
        matches_df.select("node", "reached").toDF("left", "right")
    )
    min_ids = materialise_lookup(
        roots_df.groupBy("root").agg(F.min("node").alias("least")), ["root"]
    )
    linked_df = join_lookups(roots_df, min_ids, spread_by="node").join(
        degrees_df, "node"
    )

    # Only exact duplicates need a lookup by vector to find their node. Other rows use their own id.
    duplicates = materialise_lookup(
        distinct_df.filter(F.col("copies") > 1), ["group", "vector"]
    )
    node = F.coalesce("node", "vec_id").alias("node")
    members_df = store(
        join_lookups(vectors_df, duplicates, spread_by="vec_id").select(
            "vec_id", node, "copies"
        )
    )
    n_links = F.coalesce("n_others", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    component_id = F.coalesce("least", "node")
    return join_lookups(
        members_df, materialise_lookup(linked_df, ["node"]), spread_by="vec_id"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def find_similar_pairs(
    left: Tile, right: Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate row indices from each tile and the boolean adjacency matrix between them.

    The upper bound on each cosine similarity starts at 1. Each stage tightens it by replacing the
    bound on the remaining coordinates with the dot product of the next slice plus the bound on the
    rest. The few pairs that survive pruning are verified against the original vectors.
    """
    cutoff = threshold - 1 - _rounding_tolerance(left.vectors.shape[1])
    rows = np.arange(len(left.places))
    columns = np.arange(len(right.places))
    total_delta = None
    for left_matrix, right_matrix in zip(left.stages, right.stages):
        right_matrix = right_matrix[columns]
        right_matrix[:, -1] *= -1
        delta = left_matrix[rows] @ right_matrix.T
        total_delta = delta if total_delta is None else total_delta + delta
        row_mask = total_delta.max(axis=1) >= cutoff
        rows = rows[row_mask]
        total_delta = total_delta[row_mask]
        if len(rows) == 0:
            return rows, rows, np.zeros((0, 0), bool)
        column_mask = total_delta.max(axis=0) >= cutoff
        columns = columns[column_mask]
        total_delta = total_delta.compress(column_mask, axis=1)

    left_matrix = left.vectors[rows]
    right_matrix = right.vectors[columns]
    adjacency = (
        left_matrix
        @ right_matrix.T
        / np.outer(_l2_norms(left_matrix), _l2_norms(right_matrix))
        >= threshold
    )
    if left is right:
        adjacency &= np.less.outer(rows, columns)
    return left.places[rows], right.places[columns], adjacency


def _compare_blocks(
    distinct_df: DataFrame,
    dimension: int,
    threshold: float,
    tile_rows: int,
    block_bytes: int,
) -> DataFrame:
    """Per block pair, return each linked ``node``, its degree ``n_others`` and root ``reached``."""
    distinct_df = distinct_df.filter(F.size("vector") == dimension)
    axes = _compute_principal_axes(distinct_df, dimension)
    block_rows = max(tile_rows, block_bytes // (8 * dimension))

    @F.arrow_udf("double")
    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalise(_rescale_vectors(as_matrix(vectors, dimension))) @ axes[:, 0]
        )

    def compare_block_pair(table: pa.Table) -> pa.Table:
        return _find_block_edges(table.sort_by("position"), axes, threshold, tile_rows)

    projected_df = distinct_df.withColumn("position", project_onto_first_axis("vector"))
    blocks_df = store(
        with_rank(projected_df, ["group"], ["position", "node"], "rank").withColumn(
            "block", integer_quotient(F.col("rank") - 1, block_rows)
        )
    )
    pairs_df = _find_candidate_block_pairs(
        blocks_df, _max_neighbour_distance(threshold, dimension)
    )
    pair_blocks_df = pairs_df.withColumn(
        "block", F.explode(F.array_distinct(F.array("lower", "upper")))
    )
    partition_cols = ("group", "lower", "upper")
    return (
        blocks_df.join(pair_blocks_df, ["group", "block"])
        .select(*partition_cols, "block", "position", "node", "copies", "vector")
        .repartition(shuffle_partition_count(distinct_df.sparkSession), *partition_cols)
        .groupBy(*partition_cols)
        .applyInArrow(compare_block_pair, "node long, n_others long, reached long")
    )


def _compute_principal_axes(vectors_df: DataFrame, dimension: int) -> np.ndarray:
    """Return the unit vectors' second-moment eigenvectors as columns, by descending eigenvalue."""
    moments = np.zeros((dimension, dimension))
    moment_sums = (
        vectors_df.select("vector")
        .mapInArrow(
            partial(_compute_second_moments, dimension=dimension),
            "cell long, moment double",
        )
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments.flat[moment_sums["cell"].to_numpy()] = moment_sums["moment"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(moments).eigenvectors[:, ::-1])


def _compute_second_moments(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((dimension, dimension))
    for batch in batches:
        unit_vectors = _l2_normalise(
            _rescale_vectors(as_matrix(batch["vector"], dimension))
        )
        moments += unit_vectors.T @ unit_vectors
    flat_indices = np.flatnonzero(np.tril(moments))
    yield pa.record_batch({"cell": flat_indices, "moment": moments.flat[flat_indices]})


def _find_candidate_block_pairs(blocks_df: DataFrame, max_distance: float) -> DataFrame:
    """Pair each ``lower`` block with itself and each later ``upper`` block within ``max_distance``.

    The window runs a sweep line along the first axis with two events per block: its start, and its
    end plus ``max_distance``.
    """
    events = F.array(
        F.struct(F.min("position").alias("mark"), F.lit(False).alias("is_reach")),
        F.struct(
            (F.max("position") + max_distance).alias("mark"),
            F.lit(True).alias("is_reach"),
        ),
    )
    last_started_block = F.max("block").over(
        Window.partitionBy("group").orderBy("mark")
    )
    return (
        blocks_df.groupBy("group", "block")
        .agg(events.alias("marks"))
        .select("group", "block", F.inline("marks"))
        .withColumn("last", last_started_block)
        .filter("is_reach")
        .repartition("group", "block")
        .select("group", "block", F.explode(F.sequence("block", "last")))
        .toDF("group", "lower", "upper")
    )


def _find_block_edges(
    table: pa.Table, axes: np.ndarray, threshold: float, tile_rows: int
) -> pa.Table:
    nodes = table["node"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for tiles in _iter_candidate_tile_pairs(
        table, axes, _max_neighbour_distance(threshold, len(axes)), tile_rows
    ):
        left, right, adjacency = find_similar_pairs(*tiles, threshold)
        if adjacency.any():
            degrees[left] += np.einsum("ij,j->i", adjacency, copy_counts[right])
            degrees[right] += np.einsum("ij,i->j", adjacency, copy_counts[left])
            roots = _merge_components(roots, left, right, adjacency)
    result = pa.table({"node": nodes, "n_others": degrees, "reached": nodes[roots]})
    return result.filter(degrees > 0)


def _iter_candidate_tile_pairs(
    table: pa.Table, axes: np.ndarray, max_distance: float, tile_rows: int
) -> Iterator[tuple[Tile, Tile]]:
    """Yield the tile pairs, across two blocks or within one, at most ``max_distance`` apart."""
    vectors = as_matrix(table["vector"], len(axes))
    block_ids = table["block"].to_numpy()

    def build_tiles(block_id: int) -> list[Tile]:
        indices = np.flatnonzero(block_ids == block_id)
        chunks = np.split(indices, range(tile_rows, len(indices), tile_rows))
        return [Tile.of(chunk, vectors[chunk], axes) for chunk in chunks]

    block_tiles = [build_tiles(block_id) for block_id in np.unique(block_ids)]
    pairs = (
        product(*block_tiles)
        if len(block_tiles) == 2
        else combinations_with_replacement(*block_tiles, 2)
    )
    return (
        (lower, upper)
        for lower, upper in pairs
        if upper.span[0] - lower.span[1] <= max_distance
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components of adjacent nodes, alternating one edge per row and one per column."""
    while (unmerged := adjacency & np.not_equal.outer(roots[left], roots[right])).any():
        row_mask = unmerged.any(axis=1)
        neighbours = right[unmerged.argmax(axis=1)[row_mask]]
        roots = find_local_roots(roots[left[row_mask]], roots[neighbours], len(roots))[
            roots
        ]
        left, right, adjacency = right, left, unmerged.T
    return roots


def _rounding_tolerance(dimension: int) -> float:
    """Return the margin added to bounds so that float32 rounding cannot prune a true match."""
    return 4 * (dimension + 8) * float(np.finfo(np.float32).eps)


def _max_neighbour_distance(threshold: float, dimension: int) -> float:
    """Return the maximum distance between linked unit vectors along any axis."""
    return math.sqrt(2 - 2 * (threshold - _rounding_tolerance(dimension)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow or underflow in squares."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]
