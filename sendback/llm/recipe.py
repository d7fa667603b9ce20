"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from sendback.llm.domains import DomainClassifier
from sendback.llm.mixing import MixTargets, Mixture
from sendback.llm.packing import SequenceLimits, pack_examples
from sendback.llm.tokens import Vocabulary
from sendback.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}

# Every token of a plain document counts towards the loss, and documents may be split anywhere.
DOCUMENT_LIMITS = SequenceLimits(
    tokens=2048, segments=128, loss_tokens=2048, padding=16
)


def fit_language_mixture(docs: DataFrame, targets: MixTargets, **options) -> Mixture:
    """Fit sampling rates to language targets, training the classifier on rows with a ``lang``."""
    return Mixture.fit(
        docs, DomainClassifier.fit(docs, domain="lang"), targets, **options
    )


def load_document_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary, with 1 as the EOS token id."""
    return Vocabulary.load("word_bpe_49k.json", 1, wordwise=True, folder=tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences within ``DOCUMENT_LIMITS``, using the document vocabulary."""
    return pack_examples(docs, load_document_vocabulary(tokenizer_dir), DOCUMENT_LIMITS)
