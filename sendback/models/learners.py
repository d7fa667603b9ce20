"""MLlib tree ensembles that load their individual trees lazily.

When PySpark wraps a fitted ensemble it evaluates every attribute that is not a plain property,
which creates a Python object for each tree. That can take longer than training and blocks
concurrent fits. These subclasses keep the trees in the JVM until they are accessed.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml import classification, regression


class _LazyTrees:
    @property
    def trees(self) -> list:
        return super().trees


class RandomForestRegressionModel(_LazyTrees, regression.RandomForestRegressionModel):
    """Random forest regression model with lazily loaded trees."""


class RandomForestClassificationModel(
    _LazyTrees, classification.RandomForestClassificationModel
):
    """Random forest classification model with lazily loaded trees."""


class GBTClassificationModel(_LazyTrees, classification.GBTClassificationModel):
    """Gradient-boosted trees classification model with lazily loaded trees."""


class RandomForestRegressor(regression.RandomForestRegressor):
    """Random forest regressor whose fitted model loads its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return RandomForestRegressionModel(java_model)


class RandomForestClassifier(classification.RandomForestClassifier):
    """Random forest classifier whose fitted model loads its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return RandomForestClassificationModel(java_model)


class GBTClassifier(classification.GBTClassifier):
    """Gradient-boosted trees classifier (logistic loss) whose model loads its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> GBTClassificationModel:
        return GBTClassificationModel(java_model)
