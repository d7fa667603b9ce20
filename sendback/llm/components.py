"""Distributed connected components using randomised contraction."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendback.llm.tables import store, stored, materialise_lookup
from sendback.operators.lookups import Lookup, join_lookups


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Return one ``node, root`` row per node linked by the ``left, right`` edges (long ids).

    Two nodes share a root if and only if a path connects them. Each iteration contracts every node
    into the locally reachable node with the smallest hash and drops the resulting self-loops. The
    hash is reseeded on each iteration, so even a long chain shrinks by a constant factor every
    time. Adjacency lists are never collected, regardless of a node's degree.
    """
    contractions = []
    links = store(_deduplicate_edges(links, "left", "right"))
    while not links.isEmpty():
        contractions.append(
            materialise_lookup(_choose_roots(links, seed=len(contractions)), ["node"])
        )
        relabelled_df = _join_roots(links, "left", contractions[-1], spread_by="right")
        relabelled_df = _join_roots(
            relabelled_df, "right", contractions[-1], spread_by="left", key_source=links
        )
        links = store(_deduplicate_edges(relabelled_df, "left_root", "right_root"))

    if not contractions:
        return links.toDF("node", "root")
    roots = contractions.pop()
    for contraction in reversed(contractions):
        resolved_df = _join_roots(
            contraction.table.toDF("node", "merged"), "merged", roots, spread_by="node"
        )
        roots = replace(
            contraction, table=store(resolved_df.drop("merged").toDF("node", "root"))
        )
    return roots.table


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _deduplicate_edges(links: DataFrame, *node_cols: str) -> DataFrame:
    edges_df = links.filter(F.col(node_cols[0]) != F.col(node_cols[1]))
    return edges_df.select(
        F.least(*node_cols).alias("left"), F.greatest(*node_cols).alias("right")
    ).distinct()


def _join_roots(
    df: DataFrame, node_col: str, roots: Lookup, **salting_options
) -> DataFrame:
    """Add ``<node_col>_root``, salting the join to spread hot keys across tasks."""
    lookup = replace(roots, table=roots.table.toDF(node_col, "found"), keys=[node_col])
    joined_df = join_lookups(df, lookup, **salting_options)
    return joined_df.select(
        *df.columns, F.coalesce("found", node_col).alias(f"{node_col}_root")
    )


def _choose_roots(links: DataFrame, seed: int) -> DataFrame:
    ranked_df = links.withColumns(
        {f"{side}_rank": F.xxhash64(F.lit(seed), side) for side in ("left", "right")}
    )
    candidates_df = ranked_df.mapInArrow(
        _emit_root_candidates, "node long, root long, rank long"
    )
    return candidates_df.groupBy("node").agg(F.min_by("root", "rank").alias("root"))


def _emit_root_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each node's candidate root: the lowest-ranked node reachable within its batch."""
    for batch in batches:
        endpoints = np.concatenate([batch["left"], batch["right"]])
        endpoint_ranks = np.concatenate([batch["left_rank"], batch["right_rank"]])
        ranks, first_idx, inverse_idx = np.unique(
            endpoint_ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = find_local_roots(*np.split(inverse_idx, 2), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "rank": ranks[roots]}
        )
