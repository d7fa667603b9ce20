"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell of a ``Quantiser``. The cells are concatenated and split into
*shards* of roughly equal size, so a skewed cell spans several shards. A query traverses its nearest
cells until they contain enough candidates. It is then routed to their shards with its search
*radius*, a single number that identifies the probed cells. Within each shard, the candidates are
reranked by exact inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.llm.batches import concatenated_ranges, find_run_starts
from sendback.llm.quantiser import Quantiser, inner_products
from sendback.llm.tables import store
from sendback.llm.vectors import as_matrix, get_vector_dimensions, deduplicate_vectors
from sendback.operators.sizing import shuffle_partition_count

# Every task keeps a count per cell in memory, so cap the index at about a million cells.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 16
_CELLS_PER_CHUNK = 128
_QUERIES_PER_TASK = 8192
_QUERIES_PER_MATMUL = 256
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexLayout:
    """Per-cell entry counts, which determine the mapping from cells to shards."""

    quantiser: Quantiser
    cell_sizes: np.ndarray
    shard_rows: int

    @cached_property
    def _cell_starts(self) -> np.ndarray:
        return np.cumsum(self.cell_sizes) - self.cell_sizes

    def shards_of(self, cells: pa.Array, hashes: pa.Array) -> pa.Array:
        """Hash each entry to a position within its cell and return the shard of that position."""
        cell_ids = cells.to_numpy()
        positions = (
            self._cell_starts[cell_ids] + hashes.to_numpy() % self.cell_sizes[cell_ids]
        )
        return pa.array(positions // self.shard_rows)

    def walk(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of non-empty cells, nearest first, with the entry count preceding each."""
        traversal = self.quantiser.traverse(query)
        n_seen = 0
        while len(cells := np.fromiter(islice(traversal, _CELLS_PER_CHUNK), np.int64)):
            cells = cells[self.cell_sizes[cells] > 0]
            sizes = self.cell_sizes[cells]
            yield cells, n_seen + np.cumsum(sizes) - sizes
            n_seen += sizes.sum()

    def probe(self, query: np.ndarray, n_candidates: int) -> tuple[np.ndarray, float]:
        """Return the shards and radius of the nearest cells covering ``n_candidates`` entries.

        The radius is the midpoint between the last probed cell and the next one, so that
        floating-point error cannot move a cell across the boundary.
        """
        chunks, next_distance = [], np.inf
        for cells, offsets in self.walk(query):
            chunks.append(cells[offsets < n_candidates])
            if len(unprobed_cells := cells[offsets >= n_candidates]):
                next_distance = self.quantiser.distances(query, unprobed_cells[0])
                break
        cells = np.concatenate(chunks)
        first_shard = self._cell_starts[cells] // self.shard_rows
        last_shard = (
            self._cell_starts[cells] + self.cell_sizes[cells] - 1
        ) // self.shard_rows
        shards = np.unique(
            concatenated_ranges(first_shard, last_shard - first_shard + 1)
        )
        return shards, np.mean(
            [*self.quantiser.distances(query, cells[-1:]), next_distance]
        )

    def depths(self, query: np.ndarray, target_cells: np.ndarray) -> list[int]:
        """Return the number of candidates needed to reach each target cell, in ascending order."""
        depths = []
        for cells, offsets in self.walk(query):
            depths += np.repeat(
                offsets + 1, np.equal.outer(cells, target_cells).sum(axis=1)
            ).tolist()
            if len(depths) == len(target_cells):
                break
        return depths


@dataclass(frozen=True)
class MultiIndex:
    """The materialized index ``entries`` (``vec_id, vector, cell, shard``) and their layout.

    An index holds vectors of a single dimension; ``find_neighbours`` builds one per dimension.
    Null vectors, zero vectors and vectors with a null or non-finite component are excluded from
    both indexing and querying. Rows are deduplicated by id, rows with a null id are dropped, and
    other columns are ignored. An empty index or a query of another dimension yields no results.
    """

    entries: DataFrame
    layout: IndexLayout
    vec_id: str
    embedding: str

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = 20_000,
        shard_rows: int = 16_384,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``sample_rows`` vectors, and index all vectors."""
        vectors_df = store(deduplicate_vectors(embeddings, vec_id, embedding).dropna())
        min_dimension, dimension = vectors_df.agg(
            F.min(F.size("vector")), F.max(F.size("vector"))
        ).first()
        if min_dimension != dimension:
            raise ValueError(
                "the vectors differ in length; index each length by itself"
            )
        dimension = dimension or 1
        n_rows = vectors_df.count()
        sample = as_matrix(
            _sample_vectors(vectors_df, n_rows, sample_rows)["vector"], dimension
        )
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        quantiser = Quantiser.fit(sample, n_centroids)

        @F.arrow_udf("long")
        def assign_cells(values: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells_of(as_matrix(values, dimension)))

        assigned_df = vectors_df.withColumn("cell", assign_cells("vector"))
        counts = assigned_df.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(quantiser.n_cells, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        layout = IndexLayout(quantiser, cell_sizes, shard_rows)
        shard = F.arrow_udf(layout.shards_of, "long")("cell", F.xxhash64("vec_id"))
        return cls(
            store(assigned_df.withColumn("shard", shard)), layout, vec_id, embedding
        )

    def search(self, queries: DataFrame, k: int, n_candidates: int) -> DataFrame:
        """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

        Candidates are the entries in the query's nearest cells: at least ``n_candidates``, and
        never fewer than ``k`` if the index is large enough. An entry with the query's own id is
        excluded. The score is the exact inner product, with ties broken by the smaller id.
        """
        probe = partial(
            _probe_shards, layout=self.layout, n_candidates=max(n_candidates, k + 1)
        )
        n_partitions = shuffle_partition_count(queries.sparkSession)
        valid_df = (
            self._usable(queries).toDF("query_id", "query").repartition(n_partitions)
        )
        probe_schema = f"{valid_df.schema.toDDL()}, shard long, radius double"
        probes_df = store(valid_df.mapInArrow(probe, probe_schema))
        # Salt hot shards: split their queries into blocks and replicate the shard for each block.
        n_blocks = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("n_blocks")
        block_counts_df = store(probes_df.groupBy("shard").agg(n_blocks))
        query_block = F.pmod(F.xxhash64("query_id"), "n_blocks")
        all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
        grouped_probes, grouped_entries = (
            df.join(block_counts_df, "shard")
            .withColumn("block", block)
            .drop("n_blocks")
            .repartition(n_partitions, "shard", "block")
            .groupBy("shard", "block")
            for df, block in ((probes_df, query_block), (self.entries, all_blocks))
        )
        quantiser = self.layout.quantiser

        def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(probes, entries, k, quantiser)

        return _rank_top_k(
            grouped_probes.cogroup(grouped_entries).applyInArrow(
                rerank, _SCORES_SCHEMA
            ),
            k,
        )

    def candidates_for(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_queries: int = 256,
    ) -> int:
        """Estimate the number of candidates per query needed to reach ``recall`` at ``k``.

        Ground truth comes from a brute-force search for at most ``sample_queries`` queries.
        Traversing their cells then gives the probe depth of each true neighbour. Clustered vectors
        need few candidates, while unclustered vectors need many.
        """
        valid_df = store(self._usable(queries))
        sample = _sample_vectors(valid_df, valid_df.count(), sample_queries)
        query_ids = sample["vec_id"].to_numpy()
        matrix = as_matrix(sample["vector"], self.layout.quantiser.dimension)
        exact_search = partial(
            _brute_force_search, query_ids=query_ids, queries=matrix, k=k
        )
        ground_truth_df = _rank_top_k(
            self.entries.mapInArrow(exact_search, f"{_SCORES_SCHEMA}, cell long"), k
        )
        compute_depths = partial(
            _compute_probe_depths,
            layout=self.layout,
            queries=dict(zip(query_ids.tolist(), matrix)),
        )
        depths = (
            ground_truth_df.groupBy("query_id")
            .agg(F.collect_list("cell").alias("cells"))
            .repartition(shuffle_partition_count(queries.sparkSession))
            .mapInArrow(compute_depths, "depth long")
            .toArrow()["depth"]
        )
        return int(np.quantile(depths, recall, method="higher")) if len(depths) else k

    def _usable(self, queries: DataFrame) -> DataFrame:
        vectors_df = deduplicate_vectors(queries, self.vec_id, self.embedding)
        return vectors_df.filter(F.size("vector") == self.layout.quantiser.dimension)


def find_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Index ``embeddings`` and search for ``queries``, tuned to ``recall``; see ``MultiIndex``.

    The inner product is undefined across dimensions, so each query is searched against the vectors
    of its own dimension, however rare that dimension is.
    """

    def search_dimension(dimension: int) -> DataFrame:
        matching_df = embeddings.filter(F.size(embedding) == dimension)
        index = MultiIndex.build(matching_df, vec_id=vec_id, embedding=embedding)
        return index.search(queries, k, index.candidates_for(queries, k, recall))

    return reduce(
        DataFrame.union,
        map(search_dimension, get_vector_dimensions(queries, embedding) or [1]),
    )


def _sample_vectors(vectors_df: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` rows in hash order, prefiltering to limit the data tasks send."""
    id_hash = F.xxhash64("vec_id")
    sampled_df = vectors_df.filter(
        F.pmod(id_hash, F.lit(max(1, n_rows // (2 * limit)))) == 0
    )
    return sampled_df.orderBy(id_hash).limit(limit).toArrow()


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = scores_df.select(
        "query_id",
        F.row_number().over(rank_window).alias("rank"),
        *scores_df.columns[1:],
    )
    return ranked_df.filter(F.col("rank") <= k)


def _probe_shards(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, n_candidates: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, query in enumerate(
            as_matrix(batch["query"], layout.quantiser.dimension)
        ):
            shards, radius = layout.probe(query, n_candidates)
            probes = batch.take(np.full(len(shards), row)).append_column(
                "shard", pa.array(shards)
            )
            yield probes.append_column("radius", pa.repeat(radius, len(shards)))


def _compute_probe_depths(
    batches: Iterator[pa.RecordBatch],
    layout: IndexLayout,
    queries: dict[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query_id, cells in zip(batch["query_id"].to_pylist(), batch["cells"]):
            depths = layout.depths(queries[query_id], cells.values.to_numpy())
            yield pa.record_batch({"depth": depths})


def _rerank(
    probes: pa.Table, entries: pa.Table, k: int, quantiser: Quantiser
) -> pa.Table:
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = as_matrix(entries["vector"], quantiser.dimension)
    results = [_build_score_batch(0, ids[:0], np.empty(0))]
    for batch in probes.combine_chunks().to_batches(_QUERIES_PER_MATMUL):
        queries = as_matrix(batch["query"], quantiser.dimension)
        # Shortlist k + 1 candidates because a query may match itself.
        shortlists = _shortlist_candidates(
            queries, batch["radius"].to_numpy(), vectors, cells, k + 1, quantiser
        )
        for query_id, query, rows in zip(
            batch["query_id"].to_numpy(), queries, shortlists
        ):
            scores = inner_products(vectors[rows], query)
            top_k = _top_k_indices(scores, ids[rows], query_id, k)
            results.append(
                _build_score_batch(query_id, ids[rows[top_k]], scores[top_k])
            )
    return pa.Table.from_batches(results).combine_chunks()


def _shortlist_candidates(
    queries: np.ndarray,
    radii: np.ndarray,
    vectors: np.ndarray,
    cells: np.ndarray,
    k: int,
    quantiser: Quantiser,
) -> Iterator[np.ndarray]:
    """For each query, yield the indices of rows within its radius that could be in the top ``k``.

    Each cell is scored against all queries that probe it in one matrix multiplication. Rounding in
    that product depends on row position, so rows within floating-point tolerance of the ``k``-th
    score are also retained.
    """
    starts = find_run_starts(cells)
    sizes = np.diff(starts, append=len(cells))
    distances = np.array(
        [quantiser.distances(query, cells[starts]) for query in queries]
    )
    is_probed = ~(distances > radii[:, None])
    scores = np.empty((len(queries), len(vectors)))
    for start, stop, query_mask in zip(starts, starts + sizes, is_probed.T):
        scores[query_mask, start:stop] = queries[query_mask] @ vectors[start:stop].T

    tolerance = (
        4 * quantiser.dimension * np.finfo(float).eps * np.abs(vectors).max(initial=0)
    )
    for query, cell_mask, query_scores in zip(queries, is_probed, scores):
        rows = np.flatnonzero(np.repeat(cell_mask, sizes))
        if len(rows) > k:
            approx_scores = query_scores[rows]
            rows = rows[
                ~(
                    approx_scores
                    < np.partition(approx_scores, -k)[-k]
                    - tolerance * np.abs(query).sum()
                )
            ]
        yield rows


def _brute_force_search(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = as_matrix(batch["vector"], queries.shape[1])
        results = []
        for query_id, scores in zip(query_ids, queries @ vectors.T):
            top_k = _top_k_indices(scores, ids, query_id, k)
            cells = batch["cell"].take(top_k)
            results.append(
                _build_score_batch(query_id, ids[top_k], scores[top_k]).append_column(
                    "cell", cells
                )
            )
        if results:
            yield pa.concat_batches(results)


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores, excluding ``query_id``; smaller ids win ties."""
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _build_score_batch(
    query_id: int, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    query_ids = np.full(len(ids), query_id, np.int64)
    return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})
