"""Hyperparameters of the two model families, used to build estimators for tuning and training."""

from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator

from sendback.models.learners import (
    GBTClassifier,
    RandomForestClassifier,
    RandomForestRegressor,
)
from sendback.models.leaves import LEAVES, WEIGHT

CRITERIA = ("gini", "entropy")

_MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters shared by both model families.

    Attributes:
        trees: The number of trees.
        depth: The maximum depth of each tree.
        row_share: The fraction of rows sampled to train each tree.
        feature_share: The fraction of features tried at each node, or None for the family default.
        min_gain: The minimum impurity decrease required for a split.
        bins: The number of quantile bins per feature, whose boundaries are the candidate splits.
    """

    family: ClassVar[str]

    trees: int = 100
    depth: int = 4
    row_share: float = 1.0
    feature_share: float | None = None
    min_gain: float = 0.0
    bins: int = 32

    def __post_init__(self) -> None:
        for name, is_valid in self._checks().items():
            if not is_valid:
                raise ValueError(f"{getattr(self, name)!r} is not a valid {name}")

    def estimator(self, label: str, seed: int) -> Estimator:
        """Build the MLlib estimator for these settings."""
        raise NotImplementedError

    def to_document(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return {"family": self.family, **asdict(self)}

    def _checks(self) -> dict[str, bool]:
        return {
            "trees": self.trees >= 1,
            "depth": 1 <= self.depth <= _MAX_DEPTH,
            "row_share": 0 < self.row_share <= 1,
            "feature_share": self.feature_share is None or 0 < self.feature_share <= 1,
            "min_gain": self.min_gain >= 0,
            "bins": self.bins >= 2,
        }

    def _common_params(
        self, label: str, seed: int, default_strategy: str
    ) -> dict[str, Any]:
        fraction = self.feature_share
        return {
            "labelCol": label,
            "seed": seed,
            "maxDepth": self.depth,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": (
                default_strategy if fraction is None else str(float(fraction))
            ),
            "minInfoGain": self.min_gain,
            "maxBins": self.bins,
        }


@dataclass(frozen=True)
class ForestSettings(TreeSettings):
    """Random forest settings. Each leaf holds at least ``min_leaf_share`` of the rows.

    MLlib's classifier merges sibling leaves that predict the same class, which flattens the
    probabilities. ``gini`` forests are therefore trained as regressors on the 0/1 label, where
    variance is half the Gini impurity and a leaf's mean is its return rate. ``entropy`` requires
    the classifier, so its leaf rates are computed after training; see ``leaves``.
    """

    family: ClassVar[str] = "forest"

    min_leaf_share: float = 0.0
    criterion: str = "gini"

    def estimator(self, label: str, seed: int) -> Estimator:
        params = self._common_params(label, seed, "sqrt")
        params.update(numTrees=self.trees, minWeightFractionPerNode=self.min_leaf_share)
        if self.criterion == "entropy":
            params.update(impurity="entropy", weightCol=WEIGHT, leafCol=LEAVES)
            return RandomForestClassifier(**params)
        return RandomForestRegressor(**params)

    def _checks(self) -> dict[str, bool]:
        return super()._checks() | {
            "min_leaf_share": 0 <= self.min_leaf_share < 0.5,
            "criterion": self.criterion in CRITERIA,
        }


@dataclass(frozen=True)
class BoostedSettings(TreeSettings):
    """Gradient boosting settings (logistic loss). Each leaf has at least ``min_leaf_lines`` rows."""

    family: ClassVar[str] = "boosted"

    learning_rate: float = 0.1
    min_leaf_lines: int = 1

    def estimator(self, label: str, seed: int) -> Estimator:
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_lines,
            **self._common_params(label, seed, "all"),
        )

    def _checks(self) -> dict[str, bool]:
        return super()._checks() | {
            "learning_rate": 0 < self.learning_rate <= 1,
            "min_leaf_lines": self.min_leaf_lines >= 1,
        }


FAMILIES = {settings.family: settings for settings in (ForestSettings, BoostedSettings)}


def get_settings_class(family: str) -> type[TreeSettings]:
    """Return the settings class of a model family, or raise ``ValueError`` if it is unknown."""
    if family not in FAMILIES:
        raise ValueError(f"family must be one of {tuple(FAMILIES)}, not {family!r}")
    return FAMILIES[family]


def settings_from_document(document: dict[str, Any]) -> TreeSettings:
    """Deserialize the output of ``to_document``. Settings unknown to the family raise an error."""
    params = dict(document)
    return get_settings_class(params.pop("family"))(**params)
