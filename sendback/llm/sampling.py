"""Deterministic, size-bounded sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendback.llm.columns import typed_literal, hash_to_uniform


def sample_by_label(
    labelled_docs: DataFrame,
    label_col: str,
    text_col: str,
    max_bytes: int,
    max_labels: int = 2_000,
) -> DataFrame:
    """Sample distinct, untruncated ``label, text`` rows until each label reaches ``max_bytes``.

    Texts are selected in hash order, so the sample is independent of ids, duplicates and
    partitioning. Every label gets at least one text. Rows without a label or a text are skipped.
    Raises ``ValueError`` if there are more than ``max_labels`` labels, to keep the sample bounded.
    """
    examples = labelled_docs.select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).cast("string").alias("text"),
    ).filter(F.isnotnull("label") & (F.col("text") != ""))
    sample_key = hash_to_uniform(F.col("text"))
    n_bytes = F.octet_length("text")

    # Prefilter to twice the required fraction to keep each label's window partition small.
    text_sizes = examples.select(
        "label", sample_key.alias("draw"), n_bytes.alias("n_bytes")
    ).distinct()
    cutoff = F.greatest(2 * max_bytes / F.sum("n_bytes"), F.min("draw"))
    cutoffs = dict(
        text_sizes.groupBy("label").agg(cutoff).orderBy("label").take(max_labels + 1)
    )
    if len(cutoffs) > max_labels:
        raise ValueError(
            f"{label_col} has over {max_labels} values; raise max_labels to learn them"
        )
    candidates = examples.filter(
        sample_key
        <= F.try_element_at(
            typed_literal(cutoffs, "map<string,double>"), F.col("label")
        )
    )
    bytes_before = (
        F.sum(n_bytes).over(Window.partitionBy("label").orderBy(sample_key, "text"))
        - n_bytes
    )
    return (
        candidates.distinct()
        .withColumn("bytes_before", bytes_before)
        .filter(F.col("bytes_before") < max_bytes)
        .drop("bytes_before")
    )
