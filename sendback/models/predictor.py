"""A persistable predictor that bundles everything needed for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendback.concurrency import call_concurrently
from sendback.models.ensemble import Ensemble, training_table
from sendback.models.feature_sets import FeatureSet, fill_missing_features
from sendback.models.settings import TreeSettings
from sendback.operators.encoding import LevelScores
from sendback.operators.splitting import N_FOLDS, SEED, with_folds
from sendback.shop import LABEL, LINE_ID
from sendback.sources import files


@dataclass(frozen=True)
class ReturnPredictor:
    """Optional category scores and the ensemble trained on them.

    With ``delivered_only``, the ensemble is trained on delivered lines only. Undelivered lines
    cannot be returned and get probability 0.
    """

    scores: LevelScores | None
    ensemble: Ensemble
    delivered_only: bool = False

    @classmethod
    def fit(
        cls,
        lines: DataFrame,
        features: FeatureSet,
        settings: TreeSettings,
        seed: int = SEED,
        n_folds: int = N_FOLDS,
        delivered_only: bool = False,
        scores: LevelScores | None = None,
    ) -> "ReturnPredictor":
        """Train on a model table. Lines with a null label are only used to identify rare levels.

        Pass ``scores`` to reuse the result of ``fit_category_scores`` for the same lines.
        """
        scores = scores or fit_category_scores(lines, features, seed, n_folds)
        train_df = lines.dropna(subset=LABEL)
        if delivered_only:
            train_df = train_df.filter(F.col("dd_null") == 0)
        design_matrix = _build_design_matrix(
            train_df, scores, features.columns, counted=True
        )
        model_input = design_matrix.select(LINE_ID, LABEL, *features.columns)
        with training_table(model_input, train_df.count()) as table:
            ensemble = Ensemble.fit(table, features.columns, settings, seed)
        return cls(scores, ensemble, delivered_only)

    def predict(self, lines: DataFrame, counted: Column | bool = False) -> DataFrame:
        """Add the category scores and ``probability`` to a model table without reading the label.

        ``counted`` marks lines that were passed to ``fit``; see ``LevelScores.transform``.
        """
        design_matrix = _build_design_matrix(
            lines, self.scores, self.ensemble.columns, counted
        )
        predictions = self.ensemble.with_probability(design_matrix)
        if not self.delivered_only:
            return predictions
        masked_probability = F.when(
            F.col("dd_null") == 0, F.col("probability")
        ).otherwise(0.0)
        return predictions.withColumn("probability", masked_probability)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the predictor to a new folder, writing the metadata last as a completion marker."""
        call_concurrently(
            spark,
            lambda: self.scores and self.scores.save(f"{folder}/scores"),
            lambda: self.ensemble.save(spark, f"{folder}/ensemble"),
        )
        files.write_json(
            spark, f"{folder}/predictor.json", {"delivered_only": self.delivered_only}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ReturnPredictor":
        """Load a predictor written by ``save``."""
        metadata = files.read_json(spark, f"{folder}/predictor.json")
        has_scores = files.exists(spark, f"{folder}/scores")
        scores, ensemble = call_concurrently(
            spark,
            lambda: LevelScores.load(spark, f"{folder}/scores") if has_scores else None,
            lambda: Ensemble.load(spark, f"{folder}/ensemble"),
        )
        return cls(scores, ensemble, metadata["delivered_only"])


def fit_category_scores(
    lines: DataFrame, features: FeatureSet, seed: int = SEED, n_folds: int = N_FOLDS
) -> LevelScores | None:
    """Fit category scores if the feature set uses any. Reads only IDs, labels and categories."""
    input_df = with_folds(lines, n_folds, seed) if features.blend else lines
    return features.fit_scores(input_df, n_folds)


def _build_design_matrix(
    lines: DataFrame,
    scores: LevelScores | None,
    columns: Sequence[str],
    counted: Column | bool,
) -> DataFrame:
    """Add the category scores and fill missing values in the feature columns."""
    encoded_df = scores.transform(lines, counted) if scores else lines
    return fill_missing_features(encoded_df, columns, scores and scores.encoding)
