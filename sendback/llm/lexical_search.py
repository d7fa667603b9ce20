"""Exact BM25 top-k search, pruned with score upper bounds from bit-sliced Bloom signatures.

Documents are indexed in blocks within their partitions, so texts and postings are never shuffled
and frequent terms cannot cause skew. Queries scan the blocks in bounded batches. Each task keeps a
running top k per query and rescores only documents whose upper bound could place them in it. The
per-task results are then merged into a global ranking.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sendback.functions.arithmetic import integer_quotient, sum_or_zero
from sendback.llm.batches import slice_rows_by_size
from sendback.llm.columns import ascii_lower, text_or_empty
from sendback.llm.signatures import (
    BLOCK_SCHEMA,
    BlockSearcher,
    Bm25,
    Ranking,
    build_block,
    hash_terms,
)
from sendback.llm.tables import repartition_small_input, store, materialise_lookup
from sendback.operators.lookups import join_lookups
from sendback.operators.ordering import running_totals
from sendback.sources.scratch import new_scratch_path

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BLOCK_BYTES = 4 << 20
_BLOCK_ROWS = 1024
_RANKING_BUCKETS = 64

# Each block is one multi-megabyte row, and by default Parquet checks sizes only every 100 rows.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class SignatureIndex:
    """Persisted index ``blocks``, the count of documents with any term, and their total term count.

    A term is a maximal run of characters other than ASCII punctuation, spaces and control
    characters, with A-Z lower-cased. Null and empty texts have no terms and never match. Texts are
    never truncated. Duplicate rows are indexed as separate documents, rows with a null id are
    dropped, and other columns are ignored. An empty index returns no results.
    """

    blocks: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bits_per_term: int = 32,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> "SignatureIndex":
        """Index all documents into a new ``folder``, by default in scratch space.

        A higher ``bits_per_term`` gives tighter bounds and a larger index, with the same results.
        """
        if bits_per_term < 1:
            raise ValueError("bits_per_term must be at least 1")
        folder = folder or new_scratch_path(docs.sparkSession, "index")
        texts = docs.select(F.col(doc_id).cast("long"), text_or_empty(text)).toDF(
            "doc_id", "text"
        )
        index_fn = partial(_index_partition, bits_per_term=bits_per_term)
        blocks = repartition_small_input(texts.dropna()).mapInArrow(
            index_fn, from_arrow_schema(BLOCK_SCHEMA)
        )
        blocks.write.options(**_INDEX_WRITE_OPTIONS).parquet(folder)
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> "SignatureIndex":
        """Load one or more folders written by ``build``, e.g. incremental loads, as one index."""
        blocks = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(*folders)
        return cls(
            blocks, *blocks.agg(sum_or_zero("n_docs"), sum_or_zero("n_terms")).first()
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        scoring: Bm25 = Bm25(),
        terms_per_batch: int = 50_000,
        query_id: str = "query_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``query_id, rank, doc_id, score, upper_bound`` for each query's top ``k`` results.

        Each occurrence of a query term has IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``,
        where ``df`` is its document frequency among ``N`` documents. Only positive scores are
        returned, and ties are broken by ascending id. The index is scanned once per
        ``terms_per_batch`` query terms, which also bounds driver and task memory.

        A query with no indexed terms produces no rows. Query rows are deduplicated, and different
        texts with the same id, including null, are combined into one query.
        """
        if min(k, scoring.k1, terms_per_batch) < 1 or not 0 <= scoring.b < 100:
            raise ValueError(
                "k, k1 and terms_per_batch must be at least 1, and b from 0 to 99"
            )
        texts = (
            queries.select(query_id, text_or_empty(text))
            .toDF("query_id", "text")
            .distinct()
        )
        with_totals = running_totals(
            self._weighted(texts), [], ["query_id"], {"n": F.size("terms")}
        )
        batch_id = integer_quotient(
            F.col("running_n") - F.size("terms"), terms_per_batch
        )
        batched = store(
            with_totals.select("query_id", "terms", batch_id.alias("batch"))
        )
        batch_ids = batched.agg(F.collect_set("batch")).first()[0] or [0]
        batch_results = (
            self._scan(batched.where(F.col("batch") == n), k, scoring)
            for n in batch_ids
        )

        # Every task emits its own top k per query, so reduce them per hash bucket first.
        bucket = F.pmod(F.hash("doc_id"), F.lit(_RANKING_BUCKETS))
        candidates = reduce(DataFrame.union, batch_results).withColumn("share", bucket)
        ranked = _select_top_k(
            _select_top_k(candidates, k, "query_id", "share"), k, "query_id"
        )
        return ranked.select("query_id", "rank", "doc_id", "score", "upper_bound")

    def _weighted(self, texts: DataFrame) -> DataFrame:
        """Return one row per query with its positively weighted ``terms`` and their weights."""
        term = F.explode(
            F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM_PATTERN), 0)
        )
        query_terms = (
            texts.select("query_id", term.alias("term"))
            .groupBy("query_id", "term")
            .count()
        )
        block_terms = self.blocks.select(
            F.hash("n_docs", "n_terms"), F.inline(F.arrays_zip("terms", "n_holders"))
        ).toDF("block", "term", "n_holders")
        term_lookup = materialise_lookup(
            query_terms.select("term").distinct(), ["term"]
        )
        idf_ratio = (2 * self.n_docs + 2) / (2 * F.sum("n_holders") + 1)
        weights = (
            join_lookups(block_terms, term_lookup, how="left_semi", spread_by="block")
            .groupBy("term")
            .agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))
            .where(F.col("weight") > 0)
        )
        weighted_term = F.struct(
            "term", (F.col("weight") * F.col("count")).alias("weight")
        )
        return (
            join_lookups(
                query_terms,
                materialise_lookup(weights, ["term"]),
                how="inner",
                spread_by="query_id",
            )
            .groupBy("query_id")
            .agg(F.collect_list(weighted_term).alias("terms"))
        )

    def _scan(self, query_batch: DataFrame, k: int, scoring: Bm25) -> DataFrame:
        search_fn = partial(
            _search_partition,
            queries=query_batch.toArrow(),
            k=k,
            scoring=scoring,
            corpus_size=(self.n_docs, self.n_terms),
        )
        query_id_ddl = query_batch.select("query_id").schema.toDDL()
        schema = f"{query_id_ddl}, doc_id long, score long, upper_bound long"
        return store(
            self.blocks.where(F.col("n_terms") > 0).mapInArrow(search_fn, schema)
        )


def _select_top_k(scored: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "doc_id")
    )
    return scored.withColumn("rank", rank).where(F.col("rank") <= k)


def _index_partition(
    batches: Iterator[pa.RecordBatch], bits_per_term: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().clip(_BLOCK_BYTES // _BLOCK_ROWS)
        )
        for rows in slice_rows_by_size(sizes, _BLOCK_BYTES):
            yield build_block(
                batch["doc_id"][rows].to_numpy(), batch["text"][rows], bits_per_term
            )


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    queries: pa.Table,
    k: int,
    scoring: Bm25,
    corpus_size: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    if len(queries) == 0:
        return
    term_lists = queries["terms"].combine_chunks()
    terms, weights = term_lists.flatten().flatten()
    encoded = terms.dictionary_encode()
    offsets = np.cumsum(term_lists.value_lengths())[:-1]
    query_vectors = list(
        zip(
            *(
                np.split(array.to_numpy(), offsets)
                for array in (encoded.indices, weights)
            )
        )
    )
    hashes, rankings = hash_terms(encoded.dictionary), [Ranking()] * len(query_vectors)
    for batch in batches:
        for row in range(len(batch)):
            searcher = BlockSearcher(
                batch.slice(row, 1), encoded.dictionary, hashes, scoring, corpus_size
            )
            rankings = [
                searcher.improve(ranking, *query, k)
                for ranking, query in zip(rankings, query_vectors)
            ]
    query_indices = np.arange(len(query_vectors)).repeat(
        [len(ranking.scores) for ranking in rankings]
    )
    query_ids = queries["query_id"].combine_chunks().take(query_indices)
    columns = [query_ids, *map(np.concatenate, zip(*rankings))]
    yield pa.record_batch(columns, ["query_id", "doc_id", "score", "upper_bound"])
