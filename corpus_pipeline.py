"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last return the ``documents`` schema. Every stage processes full texts of any length,
ignores extra columns, and returns an empty DataFrame for empty input.
"""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.llm import recipe
from sendback.llm.language import LanguageModel
from sendback.llm.mixing import MixTargets
from sendback.llm.repeats import remove_repeats
from sendback.llm.simhash import drop_near_duplicates
from sendback.llm.tables import read_corpus, stored, limit_arrow_batch_size
from sendback.sources.versions import new_version

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@dataclass(frozen=True)
class Options:
    """Pipeline configuration.

    Attributes:
        language_model: A fitted model. By default one is trained on the rows with a ``lang``.
        mix: Target language weights and token budget. Mixing follows deduplication, so the default
            does not upsample; it drops 10% of the corpus to approach the target weights.
        count_ids: Measure the mix in tokens, at the cost of tokenizing twice.
            Otherwise UTF-8 byte length is used as a proxy.
    """

    language_model: LanguageModel | None = None
    mix: MixTargets = MixTargets(
        recipe.LANGUAGE_WEIGHTS, budget_share=0.9, max_rate=1.0
    )
    count_ids: bool = False


DEFAULTS = Options()


def identify_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Drop documents in unrecognised languages and set ``lang`` to the prediction for the rest.

    Texts that are null, contain no letters or tie between languages are also dropped. Duplicate
    rows and rows with a null id or ``lang`` are classified normally. If the model has no languages
    and any text contains a letter, raise ``ValueError`` instead of dropping the entire corpus.
    """
    docs = _select_document_columns(spark, docs)
    model = options.language_model or LanguageModel.fit(docs)
    if not model.trees and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document has a lang to learn from; give a fitted language model"
        )
    recognised_df = model.keep_recognised(docs)
    return recognised_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Remove near-duplicates, clustering documents linked by a SimHash Hamming distance <= 3.

    Each cluster keeps exactly one row, the one with the lowest id (nulls last), even if that row
    is duplicated. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=3, max_distance=3
    )


def cut_repeats(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Remove later occurrences of substrings of 100 bytes or more, and recompute ``n_chars``.

    Documents that become empty are dropped. Null and empty texts and rows with a null id pass
    through unchanged, and duplicate rows are trimmed identically.
    """
    deduplicated_df = remove_repeats(_select_document_columns(spark, docs), window=100)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_domains(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Resample documents to the language weights and token budget in ``options.mix``.

    A language with too little data is kept in full, the others fill the budget, and the shortfall
    is logged. Languages without a weight are kept, as are all rows if none has a ``lang``. Null
    and empty texts count as zero tokens. Duplicate rows are kept or dropped together.
    """
    token_count = (
        recipe.load_document_vocabulary().id_count()
        if options.count_ids
        else F.octet_length("text")
    )
    return recipe.fit_language_mixture(
        _select_document_columns(spark, docs), options.mix, tokens=token_count
    ).sample()


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids and assigned sequence.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and
    rows with a null id. Ties between chunks are broken in favour of the earlier one.
    """
    return recipe.pack_documents(_select_document_columns(spark, docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, options: Options = DEFAULTS) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir, options)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish the ``pieces`` table as a new version under the output root."""
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="root folder of the results")
    parser.add_argument(
        "--labelled", help="Parquet with text and lang, to learn languages from"
    )
    parser.add_argument(
        "--weights", type=json.loads, default=DEFAULTS.mix.weights, help="as JSON"
    )
    parser.add_argument("--budget-share", type=float, default=DEFAULTS.mix.budget_share)
    parser.add_argument(
        "--count-ids", action="store_true", help="mix by token ids, not by bytes"
    )
    args = parser.parse_args(argv)
    mix = replace(DEFAULTS.mix, weights=args.weights, budget_share=args.budget_share)
    spark = SparkSession.builder.appName("sendback corpus").getOrCreate()
    with new_version(spark, args.output) as version_dir:
        model = (
            LanguageModel.fit(spark.read.parquet(args.labelled))
            if args.labelled
            else None
        )
        packed_df = run(spark, args.corpus, Options(model, mix, args.count_ids))
        packed_df.write.parquet(f"{version_dir}/pieces")


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(spark)
    return docs.select(DOCUMENT_COLUMNS)


@stored
def _apply_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str, options: Options
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir, options)


if __name__ == "__main__":
    main()
