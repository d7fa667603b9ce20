"""Target encoding: replace categorical values with scores learned from the label."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.functions import evidence
from sendback.functions.arithmetic import sum_or_zero
from sendback.functions.evidence import OutcomeCounts
from sendback.operators import levels
from sendback.operators.levels import LEVEL_KEY, RARE_LEVEL
from sendback.operators.lookups import Lookup, join_lookups, filter_by_keys
from sendback.operators.sizing import small_input_bytes
from sendback.operators.splitting import N_FOLDS
from sendback.shop import LABEL, LINE_ID
from sendback.sources import files
from sendback.sources.scratch import materialize

METHODS = ("woe", "log_odds", "mean")

# Prefix for score columns that were joined in an earlier step, ahead of the transform.
PRECOMPUTED_PREFIX = "_carried_"


@dataclass(frozen=True)
class Encoding:
    """Configuration for target encoding of categorical features.

    Attributes:
        method: ``woe`` (weight of evidence), ``log_odds`` (log odds of an item being kept,
            without the class prior) or ``mean`` (return rate).
        features: The columns to encode.
        thresholds: Minimum row count, either shared or one per feature. Less frequent values
            are merged into a single rare level.
        correction: Smoothing value that replaces a share or rate of zero.
        null_level: The level assigned to null values. If unset, no score is learned for them.
    """

    method: str
    features: tuple[str, ...]
    thresholds: int | tuple[int, ...] = 1
    correction: float = 0.01
    null_level: str | None = None

    def __post_init__(self) -> None:
        if self.method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}, not {self.method!r}")
        if not 0 < self.correction < 1:
            raise ValueError(
                f"correction must lie between 0 and 1, not {self.correction}"
            )
        levels.thresholds_by_feature(self.features, self.thresholds)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Encoding":
        """Deserialize an encoding from parsed JSON, converting lists back to tuples."""
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in document.items()}
        )

    @property
    def score_columns(self) -> dict[str, str]:
        """Mapping from each feature to the name of its score column."""
        prefix = "ce" if self.method == "mean" else "woe"
        return {feature: f"{prefix}_{feature}" for feature in self.features}

    @property
    def neutral_score(self) -> float:
        """The default score for unseen levels."""
        return 0.5 if self.method == "mean" else 0.0

    def of_features(self, features: Sequence[str], **overrides: int) -> "Encoding":
        """Copy this configuration for other features, keeping thresholds unless overridden."""
        by_feature = (
            levels.thresholds_by_feature(self.features, self.thresholds) | overrides
        )
        thresholds = tuple(
            by_feature.get(feature, min(by_feature.values())) for feature in features
        )
        return replace(self, features=tuple(features), thresholds=thresholds)

    def fit(self, lines: DataFrame, label: str = LABEL) -> "LevelScores":
        """Fit a score for each level. Rows with a null label count only toward the thresholds."""
        counts, (score,) = self._count_and_score(lines, label, [F.lit(True)])
        return LevelScores(
            self, counts.select(*LEVEL_KEY, "has_values", score.alias("score"))
        )

    def fit_by_fold(
        self, lines: DataFrame, n_folds: int = N_FOLDS, label: str = LABEL
    ) -> "LevelScores":
        """Fit out-of-fold scores: one per level and ``fold``, using the rows of the other folds.

        All folds are counted in a single pass, and each level's scores are stored as an array.
        """
        train_filters = [F.col("fold") != fold for fold in range(n_folds)]
        counts, scores = self._count_and_score(lines, label, train_filters)
        table = counts.select(*LEVEL_KEY, "has_values", F.array(*scores).alias("score"))
        return LevelScores(self, table, n_folds)

    def _count_and_score(
        self, lines: DataFrame, label: str, row_filters: list[Column]
    ) -> tuple[DataFrame, list[Column]]:
        """Return the materialized counts of the merged levels and one score per row filter."""
        count_names = [
            (f"labelled_{index}", f"returned_{index}")
            for index in range(len(row_filters))
        ]
        conditions = {}
        for (labelled, returned), row_filter in zip(count_names, row_filters):
            conditions[labelled] = row_filter & F.col(label).isNotNull()
            conditions[returned] = row_filter & (F.col(label) == 1)
        counts = materialize(self._merged_counts(lines, conditions))
        totals = (
            counts.filter(F.col("feature") == self.features[0])
            .agg(*(sum_or_zero(name).alias(name) for name in conditions))
            .first()
        )
        return counts, [
            self._score(
                OutcomeCounts(*map(F.col, pair)),
                OutcomeCounts(*(F.lit(totals[n]) for n in pair)),
            )
            for pair in count_names
        ]

    def _merged_counts(
        self, lines: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        thresholds = levels.thresholds_by_feature(self.features, self.thresholds)
        counts = levels.count_levels(lines, self.features, **conditions)
        counts = counts.withColumn("has_values", F.isnotnull("level"))
        if max(thresholds.values()) == 1 and self.null_level is None:
            return counts
        filled_level = F.coalesce("level", F.lit(self.null_level))
        merged_level = F.when(levels.is_rare(thresholds), RARE_LEVEL).otherwise(
            filled_level
        )
        return (
            counts.withColumn("level", merged_level)
            .groupBy(*LEVEL_KEY)
            .agg(
                F.max("has_values").alias("has_values"),
                *(F.sum(n).alias(n) for n in conditions),
            )
        )

    def _score(self, level_counts: OutcomeCounts, totals: OutcomeCounts) -> Column:
        if self.method == "woe":
            return evidence.weight_of_evidence(level_counts, totals, self.correction)
        if self.method == "log_odds":
            return evidence.log_odds_of_keeping(level_counts, self.correction)
        return evidence.return_rate(level_counts)


@dataclass(frozen=True)
class LevelScores:
    """A fitted ``Encoding``: a table with the ``score`` of each feature and merged level.

    ``has_values`` is false for a level that contains only nulls, which must not match any string
    value. If ``n_folds`` is set, each score is an array with one element per fold. Scores for the
    ``carried`` features must already be joined to the input; see ``carried_ahead``.
    """

    encoding: Encoding
    table: DataFrame
    n_folds: int | None = None
    carried: tuple[str, ...] = ()

    def transform(
        self, lines: DataFrame, counted: Column | bool, row_id: str = LINE_ID
    ) -> DataFrame:
        """Add a score column per feature.

        ``counted`` flags the rows used for fitting. Their rare values get the score of the rare
        level. Other rows are looked up by their raw value and fall back to the neutral score if
        there is no match.
        """
        for feature in self.carried:
            name = self.encoding.score_columns[feature]
            lines = lines.withColumnRenamed(PRECOMPUTED_PREFIX + name, name)
        pending_lookups = (
            lookup
            for lookup in self.lookups(lines)
            if lookup.keys[0] not in self.carried
        )
        return self.complete(
            join_lookups(lines, *pending_lookups, spread_by=row_id), counted
        )

    def carried_ahead(self, lines: DataFrame) -> tuple["LevelScores", list[Lookup]]:
        """Split off the non-broadcast lookups so they can be joined during an earlier shuffle.

        Returns the ``LevelScores`` to apply after those joins, and the lookups to join.
        """
        renames = {
            name: PRECOMPUTED_PREFIX + name
            for name in self.encoding.score_columns.values()
        }
        shuffle_lookups = [
            replace(lookup, table=lookup.table.withColumnsRenamed(renames))
            for lookup in self.lookups(lines)
            if lookup.strategy != "broadcast"
        ]
        return (
            replace(self, carried=tuple(lookup.keys[0] for lookup in shuffle_lookups)),
            shuffle_lookups,
        )

    def lookups(self, lines: DataFrame) -> list[Lookup]:
        """Build the score lookups to join to ``lines`` (the first step of ``transform``)."""
        table = self.table.filter("has_values")
        return levels.build_level_lookups(
            lines, table, "score", self.encoding.score_columns
        )

    def complete(
        self, joined_df: DataFrame, counted: Column | bool, relabel: bool = False
    ) -> DataFrame:
        """Fill in the scores of unmatched values (the second step of ``transform``).

        With ``relabel``, each feature is replaced by its merged level as a string.
        """
        score_columns = self.encoding.score_columns
        null_level = self.encoding.null_level
        counted = F.lit(counted)
        neutral = F.lit(self._neutral_score)
        columns = {
            name: F.col(name)
            for name in joined_df.columns
            if name not in score_columns.values()
        }
        for feature, name in score_columns.items():
            fallback = F.when(
                counted, self._special_score(feature, RARE_LEVEL)
            ).otherwise(neutral)
            if null_level is None:
                null_score = F.when(~counted, neutral)
            else:
                null_score = self._special_score(feature, null_level)
            columns[name] = F.when(F.isnull(feature), null_score).otherwise(
                F.coalesce(name, fallback)
            )
            if relabel:
                columns[feature] = levels.merged_level(
                    feature, F.isnotnull(name), null_level
                )
        return joined_df.select(*(value.alias(name) for name, value in columns.items()))

    def needed_by(self, lines: DataFrame) -> "LevelScores":
        """Filter a large saved score table to the levels that a micro-batch may need."""
        if small_input_bytes(self.table) is not None:
            return self
        special_levels = (
            F.lit(level) for level in (RARE_LEVEL, self.encoding.null_level)
        )
        values = (F.col(feature).cast("string") for feature in self.encoding.features)
        required_levels = lines.select(
            F.explode(F.array(*values, *special_levels)).alias("level")
        )
        return replace(
            self,
            table=materialize(filter_by_keys(self.table, required_levels, ["level"])),
        )

    def blended(self) -> "LevelScores":
        """Average each level's per-fold scores into a single, more stable score."""
        if self.n_folds is None:
            raise ValueError("only scores that were fitted by fold can be blended")
        mean_score = mean_fold_score(F.col("score"), self.n_folds)
        return replace(
            self, table=self.table.withColumn("score", mean_score), n_folds=None
        )

    def without_fold(self, fold: int) -> "LevelScores":
        """Select the per-fold scores that were fitted with ``fold`` held out."""
        return LevelScores(
            self.encoding, self.table.withColumn("score", F.get("score", fold))
        )

    def save(self, folder: str) -> None:
        """Write the score table and its encoding metadata to a new directory."""
        self.table.sortWithinPartitions("level").write.parquet(f"{folder}/levels")
        metadata = {"encoding": asdict(self.encoding), "n_folds": self.n_folds}
        files.write_json(self.table.sparkSession, f"{folder}/encoding.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LevelScores":
        """Load a fitted encoding written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/encoding.json")
        table = spark.read.parquet(f"{folder}/levels")
        return cls(
            Encoding.from_document(metadata["encoding"]), table, metadata["n_folds"]
        )

    @property
    def _neutral_score(self) -> float | list[float]:
        neutral = self.encoding.neutral_score
        return [neutral] * self.n_folds if self.n_folds else neutral

    def _special_score(self, feature: str, level: str) -> Column:
        return F.lit(self._special_scores.get((feature, level), self._neutral_score))

    @cached_property
    def _special_scores(self) -> dict[tuple[str, str], float | list[float]]:
        """Scores of the rare and null levels. Collects at most two rows per feature."""
        special_df = self.table.filter(
            F.col("level").isin(RARE_LEVEL, self.encoding.null_level)
        )
        return {(row.feature, row.level): row.score for row in special_df.collect()}


def mean_fold_score(scores: Column, n_folds: int) -> Column:
    """Return the mean of an array of per-fold scores."""
    return sum(scores[fold] for fold in range(n_folds)) / n_folds


def out_of_fold_score_columns(
    encoding: Encoding, fold: Column | int
) -> dict[str, Column]:
    """Select the score fitted with ``fold`` held out from each per-fold score array."""
    return {name: F.get(name, fold) for name in encoding.score_columns.values()}
