"""Estimate probabilities from the per-leaf return rates of a random forest classifier.

MLlib's classifier merges sibling leaves that predict the same class. If most lines are not
returned, a tree can collapse to a single leaf. The trees are therefore trained with balanced class
weights, so a leaf's class indicates whether it is above or below the overall rate. The predicted
classes are then ignored, and each leaf is assigned the return rate of all its training lines.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendback.functions.arithmetic import nested_literal
from sendback.shop import LABEL

# The forest's input column for sample weights and output column for per-tree leaf indices.
WEIGHT = "class_weight"
LEAVES = "leaves"

LeafRates = Sequence[Sequence[float]]


def with_class_weights(train_df: DataFrame) -> DataFrame:
    """Add a balanced ``WEIGHT`` column that has mean 1 and the same sum in both classes."""
    positive_rate = train_df.agg(F.avg(LABEL)).first()[0]
    class_frequency = F.when(F.col(LABEL) == 1, positive_rate).otherwise(
        1 - F.lit(positive_rate)
    )
    return train_df.withColumn(WEIGHT, F.try_divide(F.lit(0.5), class_frequency))


def compute_leaf_rates(predictions: DataFrame) -> LeafRates:
    """Compute the return rate per tree and leaf, shuffling and collecting only one row per leaf."""
    assignments = predictions.select(
        F.posexplode(vector_to_array(F.col(LEAVES))), LABEL
    )
    leaves = (
        assignments.groupBy("pos", F.col("col").cast("int").alias("leaf"))
        .avg(LABEL)
        .toArrow()
    )
    tree_ids, _, rates = leaves.sort_by(
        [("pos", "ascending"), ("leaf", "ascending")]
    ).columns
    return [
        tree_rates.tolist()
        for tree_rates in np.split(
            rates.to_numpy(), np.cumsum(np.bincount(tree_ids))[:-1]
        )
    ]


def mean_leaf_rate(rates: LeafRates) -> Column:
    """Average the return rate of each line's leaf across all trees."""
    rate_lookup = nested_literal(rates, "array<array<double>>")
    line_rates = F.zip_with(
        rate_lookup,
        vector_to_array(F.col(LEAVES)),
        lambda tree, leaf: tree[leaf.cast("int")],
    )
    return F.aggregate(line_rates, F.lit(0.0), lambda acc, rate: acc + rate) / len(
        rates
    )
