"""Predict returns for order lines as they arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sendback.functions import durations
from sendback.functions.flags import line_flag_columns
from sendback.models.feature_sets import FINAL_ENCODING, FeatureSet
from sendback.models.predictor import ReturnPredictor
from sendback.models.settings import ForestSettings, TreeSettings
from sendback.operators.encoding import Encoding
from sendback.operators.information import WOE_SMOOTHING
from sendback.operators.splitting import SEED
from sendback.plans.lines import read_known
from sendback.shop import DEFAULT_SHOP_RULES, ShopRules
from sendback.sources.scratch import new_scratch_path
from sendback.sources.tables import Source, get_shop_rules
from sendback.sources.versions import (
    get_current_version_path,
    get_latest_commit_number,
    new_version,
)
from sendback.streaming.jobs import CATCH_UP, Pace, follow
from sendback.streaming.store import Store, Table

# These features depend only on the line itself, so predictions never need to be recomputed.
ARRIVAL_FEATURES = FeatureSet(
    ("dd_null", "item_price", "summer_sale", "color_returner", "clt"),
    Encoding("woe", FINAL_ENCODING.features, correction=WOE_SMOOTHING),
)
ARRIVAL_FOREST_SETTINGS = ForestSettings(
    trees=50, depth=6, row_share=0.7, min_leaf_share=0.001
)

_SCORE_COLUMNS = tuple(ARRIVAL_FEATURES.encoding.score_columns.values())

PREDICTIONS = Table(
    "predictions",
    f"order_item_id bigint, {', '.join(f'{name} double' for name in _SCORE_COLUMNS)}, "
    "dd_null int, probability double",
)


def with_arrival_features(
    lines: DataFrame, rules: ShopRules = DEFAULT_SHOP_RULES
) -> DataFrame:
    """Add the derived columns required by ``ARRIVAL_FEATURES``."""
    return lines.withColumns(
        {**line_flag_columns(rules), "clt": durations.customer_lifetime()}
    )


def train_arrival_model(
    spark: SparkSession,
    source: Source,
    model_root: str,
    settings: TreeSettings = ARRIVAL_FOREST_SETTINGS,
    seed: int = SEED,
) -> None:
    """Train on all labelled lines and publish the model as a new version under ``model_root``."""
    train_df = with_arrival_features(read_known(spark, source), get_shop_rules(source))
    with new_version(spark, model_root) as version_dir:
        ReturnPredictor.fit(train_df, ARRIVAL_FEATURES, settings, seed).save(
            spark, version_dir
        )


def stream_score_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Score incoming lines with the model under ``<output>/model``, training one if none exists.

    Each line is scored once and appended. A newly published model takes effect when the job is
    restarted.
    """
    lines_df = pace.read(spark, source, "unknown_lines")
    output = output or new_scratch_path(spark, "output")
    model_root = f"{output}/model"
    if get_latest_commit_number(spark, model_root) < 0:
        train_arrival_model(spark, source, model_root)
    predictor = ReturnPredictor.load(spark, get_current_version_path(spark, model_root))

    def score_batch(store: Store, batch: DataFrame) -> None:
        batch_predictor = replace(predictor, scores=predictor.scores.needed_by(batch))
        store.upsert(
            PREDICTIONS,
            batch_predictor.predict(
                with_arrival_features(batch, get_shop_rules(source))
            ),
        )

    return follow(lines_df, score_batch, output, pace).read(PREDICTIONS)
