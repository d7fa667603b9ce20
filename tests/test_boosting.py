"""A single boosted fit yields a loss per tree count, and early stopping selects the best count."""

from dataclasses import replace

import numpy as np
import pytest

from sendback.concurrency import map_concurrently
from sendback.models.ensemble import Ensemble, training_table
from sendback.models.settings import BoostedSettings
from sendback.models.stopping import fit_with_early_stopping
from sendback.plans.features.model_tables import read_model_tables
from tests.test_models import FEATURE_COLUMNS, make_lines_with_signal

HIGH_LEARNING_RATE_SETTINGS = BoostedSettings(
    trees=60, depth=2, row_share=0.3, feature_share=0.5, learning_rate=0.5
)


def test_early_stopping_respects_patience_and_max_trees(spark):
    def improves_with_patience(seed: int) -> bool:
        no_patience_trees = Ensemble.fit(
            train_df,
            FEATURE_COLUMNS,
            HIGH_LEARNING_RATE_SETTINGS,
            seed,
            stop_on=is_validation,
        ).settings.trees
        result = fit_with_early_stopping(
            train_df,
            is_validation,
            FEATURE_COLUMNS,
            HIGH_LEARNING_RATE_SETTINGS,
            patience=4,
            seed=seed,
        )
        losses = result.valid_losses
        best_trees = result.best.settings.trees
        assert no_patience_trees == 1 + np.argmax(
            np.diff(losses) > 0
        ) and best_trees == 1 + np.argmin(losses)
        assert best_trees + 4 <= len(losses) < HIGH_LEARNING_RATE_SETTINGS.trees
        return no_patience_trees < best_trees

    with training_table(make_lines_with_signal(spark, 600)) as train_df:
        is_validation = train_df.order_item_id < 200
        assert any(map_concurrently(spark, improves_with_patience, [10, 20, 30]))
        capped_result = fit_with_early_stopping(
            train_df,
            is_validation,
            FEATURE_COLUMNS,
            replace(HIGH_LEARNING_RATE_SETTINGS, trees=3),
        )
    assert len(capped_result.valid_losses) == len(capped_result.train_losses) == 3
