"""Queries that run each operator with production settings on a full table in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.llm import recipe
from sendback.llm.chat import compute_chat_digests, format_chats
from sendback.llm.columns import text_or_empty
from sendback.llm.embedding_dedup import embedding_groups
from sendback.llm.language import LanguageModel
from sendback.llm.lexical_search import SignatureIndex
from sendback.llm.licenses import scan_licenses
from sendback.llm.mixing import MixTargets
from sendback.llm.neighbours import find_neighbours
from sendback.llm.pieces import PieceModel, decode_pieces, encode_pieces
from sendback.llm.repeats import find_repeats, bytes_outside_spans, count_span_bytes
from sendback.llm.simhash import simhash_groups
from sendback.llm.tables import read_corpus, limit_arrow_batch_size
from sendback.llm.url_filter import classify_urls
from sendback.llm.url_model import UrlModel


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document, with the licenses whose notices it contains."""
    return scan_licenses(_read_documents(spark, corpus_dir))


def page_verdicts(
    spark: SparkSession, corpus_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Classify each page using the URL rules and a model fitted on ``url, blocked`` rows."""
    pages = read_corpus(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(pages, UrlModel.fit(labelled_urls), recipe.URL_RULES).drop(
        "url"
    )


def chat_audit(
    spark: SparkSession, corpus_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation, with checksums computed from its formatted text."""
    turns = read_corpus(spark, corpus_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    if extra_turns is not None:
        turns = turns.unionByName(extra_turns)
    return compute_chat_digests(format_chats(turns))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's duplicate spans (100-byte window) and checksum the remaining text."""
    docs = _read_documents(spark, corpus_dir).select("doc_id", "text")
    text = text_or_empty("text")
    spans = F.col("repeats")
    return find_repeats(docs, window=100).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        count_span_bytes(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(text, spans), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity 0.98 and whether it is kept."""
    return embedding_groups(
        read_corpus(spark, corpus_dir, "embeddings"), 0.98, within="label"
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all vectors for the top 20 neighbours, by inner product, of every 20th vector."""
    embeddings = read_corpus(spark, corpus_dir, "embeddings")
    return find_neighbours(embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), 20)


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_documents(spark, corpus_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs.drop("lang")).drop("text")


def mixing_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's domain posteriors, fitted sampling rate and sampled copy count."""
    docs = _read_documents(spark, corpus_dir)
    targets = MixTargets(recipe.LANGUAGE_WEIGHTS)
    return recipe.fit_language_mixture(
        docs, targets, keep=("doc_id", "source")
    ).with_rates()


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document segment in a 2,048-token sequence, with a token id checksum."""
    segments = recipe.pack_documents(_read_documents(spark, corpus_dir))
    return segments.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 3.
    """
    groups = simhash_groups(_read_documents(spark, corpus_dir), 3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = SignatureIndex.build(_read_documents(spark, corpus_dir))
    matches = index.search(
        read_corpus(spark, corpus_dir, "benchmark"), 20, query_id="item_id"
    )
    return matches.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")


def piece_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and decoded text, and its byte span length."""
    model = PieceModel.load("piece_bpe_32k.model")
    encoded = encode_pieces(
        _read_documents(spark, corpus_dir).select("doc_id", "text"), model
    )
    span_length = F.element_at("bounds", -1) - F.element_at("bounds", 1)
    return decode_pieces(
        encoded.select("doc_id", "ids", span_length.alias("n_bytes")), model
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_bytes",
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_corpus(spark, corpus_dir, "documents")
