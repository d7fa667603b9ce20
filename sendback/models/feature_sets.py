"""Feature sets: the model table columns a model uses and how categorical features are encoded."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from sendback.operators.encoding import Encoding, LevelScores
from sendback.operators.features import DEFAULT_OPTIONS, FeatureOptions
from sendback.operators.information import WOE_SMOOTHING
from sendback.operators.reshaping import MISSING, fill_missing
from sendback.operators.splitting import N_FOLDS
from sendback.shop import SCORED_CATEGORIES

ENCODERS = ("woe", "mean", "none")


@dataclass(frozen=True)
class FeatureSet:
    """Numeric features plus optional target-encoded categorical features.

    With ``blend``, the final model uses the mean of each level's per-fold scores instead of one
    score fitted on all training rows. ``options`` configures how the model tables are built.
    """

    numeric: tuple[str, ...]
    encoding: Encoding | None = None
    blend: bool = False
    options: FeatureOptions = DEFAULT_OPTIONS

    def __post_init__(self) -> None:
        if self.options.learn_titles and any(
            name.startswith("title_") for name in self.numeric
        ):
            raise ValueError(
                "a model that reads fixed title columns cannot use learned titles"
            )

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "FeatureSet":
        """Deserialize a feature set from the output of ``to_document``."""
        encoding = document["encoding"] and Encoding.from_document(document["encoding"])
        options = FeatureOptions.from_document(document["options"])
        return cls(tuple(document["numeric"]), encoding, document["blend"], options)

    def to_document(self) -> dict[str, Any]:
        """Return the feature set as a JSON-serializable dict."""
        return asdict(self)

    @property
    def columns(self) -> tuple[str, ...]:
        """The model's input columns, in order."""
        score_columns = self.encoding.score_columns.values() if self.encoding else ()
        return (*self.numeric, *score_columns)

    def with_encoder(self, encoder: str) -> "FeatureSet":
        """Encode categorical features with ``woe`` or ``mean``, or drop them with ``none``.

        Blending applies only to weight-of-evidence encoding.
        """
        if encoder not in ENCODERS:
            raise ValueError(f"encoder must be one of {ENCODERS}, not {encoder!r}")
        encoding = (
            None if encoder == "none" else replace(self._scored(), method=encoder)
        )
        return replace(self, encoding=encoding, blend=self.blend and encoder == "woe")

    def with_user_threshold(self, threshold: int) -> "FeatureSet":
        """Group customers with fewer than ``threshold`` order lines into one rare level."""
        encoding = self._scored()
        return replace(
            self, encoding=encoding.of_features(encoding.features, user_id=threshold)
        )

    def with_options(self, options: FeatureOptions) -> "FeatureSet":
        """Replace the options. Unavailable price ratios fall back to the first aggregate."""

        def resolve_column(name: str) -> str:
            aggregate = name.removeprefix("rolling_").removesuffix("_ref_price")
            is_missing = (
                name.endswith("_ref_price") and aggregate not in options.aggregates
            )
            return (
                name.replace(aggregate, options.aggregates[0]) if is_missing else name
            )

        numeric = tuple(dict.fromkeys(map(resolve_column, self.numeric)))
        return replace(self, numeric=numeric, options=options)

    def fit_scores(self, df: DataFrame, n_folds: int = N_FOLDS) -> LevelScores | None:
        """Fit the final model's target encoding, if any. Blending requires a ``fold`` column."""
        if self.encoding is None:
            return None
        if self.blend:
            return self.encoding.fit_by_fold(df, n_folds).blended()
        return self.encoding.fit(df)

    def _scored(self) -> Encoding:
        if self.encoding is None:
            raise ValueError("this feature set scores no categories")
        return self.encoding


def fill_missing_features(
    df: DataFrame, columns: Sequence[str], encoding: Encoding | None
) -> DataFrame:
    """Impute encoded features with the neutral score and other features with their sentinel."""
    if encoding:
        df = df.fillna(
            encoding.neutral_score, subset=list(encoding.score_columns.values())
        )
    return fill_missing(df, columns)


# Customers with a single order line share one score; nulls are encoded as a regular level.
FINAL_ENCODING = Encoding(
    "woe",
    ("user_id", "brand_id", "item_size", "item_color", "item_id"),
    thresholds=(2, 1, 1, 1, 1),
    correction=WOE_SMOOTHING,
    null_level=str(MISSING),
)

# The features that remained after feature selection.
FINAL_FEATURES = FeatureSet(
    (
        "item_price",
        "dd_null",
        "dd_1994",
        "orderday",
        "age",
        "clt",
        "delivery_time",
        "solo_purchase",
        "summer_sale",
        "color_returner",
        "median_ref_price",
        "rolling_max_ref_price",
    ),
    FINAL_ENCODING,
    blend=True,
)

# Minimum row count for a value to get its own level in the conservative encodings.
MIN_LEVEL_COUNT = 10

WIDE_ENCODING = Encoding("woe", SCORED_CATEGORIES, MIN_LEVEL_COUNT)

# All features in the model tables, with one price ratio representing all six.
WIDE_FEATURES = FeatureSet(
    (
        "item_price",
        "dd_null",
        "dd_1994",
        "orderday",
        "age",
        "clt",
        "delivery_time",
        "rel_pfreq",
        "most_exp_item",
        "solo_purchase",
        "unsized_dummy",
        "summer_sale",
        "color_keeper",
        "color_returner",
        "title_family",
        "title_mr",
        "title_mrs",
        "title_not_reported",
        "mean_ref_price",
    ),
    WIDE_ENCODING,
)
