"""Early stopping: select the number of boosted trees by validation loss."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from sendback.models.binned_trees import grow_boosted
from sendback.models.ensemble import Ensemble, get_binned_fit_row_count
from sendback.models.settings import BoostedSettings
from sendback.operators.splitting import SEED

PATIENCE = 25

# MLlib cannot resume training, so each refit multiplies the look-ahead by this factor.
_LOOK_AHEAD_FACTOR = 3


class EarlyStoppingResult(NamedTuple):
    """The ``best`` ensemble and the log losses after every boosting iteration, in order."""

    best: Ensemble
    train_losses: Sequence[float]
    valid_losses: Sequence[float]


def fit_with_early_stopping(
    lines: DataFrame,
    validates: Column,
    columns: Sequence[str],
    settings: BoostedSettings,
    patience: int = PATIENCE,
    seed: int = SEED,
) -> EarlyStoppingResult:
    """Train up to ``settings.trees`` trees, stopping after ``patience`` without improvement.

    ``validates`` marks the rows of a ``training_table`` that are held out for validation. MLlib
    stops at the first tree that does not lower the validation loss. That can be noise, so the model
    is refitted with more trees until at least ``patience`` follow the best iteration. Ties go to
    the fewest trees. With ``binned_fits``, training is resumed instead, so no tree is built twice.
    """
    train_df = lines.filter(~validates)
    valid_df = lines.filter(validates)
    look_ahead = patience
    with _incremental_trainer(lines, validates, columns, settings, seed) as (
        ensemble,
        fit_trees,
    ):
        while True:
            losses = ensemble.staged_losses(valid_df)
            best_n_trees = losses.index(min(losses)) + 1
            if len(losses) >= min(best_n_trees + patience, settings.trees):
                return EarlyStoppingResult(
                    ensemble.cut(best_n_trees), ensemble.staged_losses(train_df), losses
                )
            look_ahead *= _LOOK_AHEAD_FACTOR
            ensemble = fit_trees(min(best_n_trees + look_ahead, settings.trees))


@contextmanager
def _incremental_trainer(
    lines: DataFrame,
    validates: Column,
    columns: Sequence[str],
    settings: BoostedSettings,
    seed: int,
) -> Iterator[tuple[Ensemble, Callable[[int], Ensemble]]]:
    """Yield an initial ensemble and a function that trains one with a larger number of trees."""
    train_df, trees = lines.filter(~validates), []

    def refit(n_trees: int) -> Ensemble:
        return Ensemble.fit(train_df, columns, replace(settings, trees=n_trees), seed)

    def resume(n_trees: int) -> Ensemble:
        trees.extend(islice(tree_iter, n_trees - len(trees)))
        return Ensemble.of_trees(lines.sparkSession, columns, settings, trees)

    if n_rows := get_binned_fit_row_count(train_df):
        with closing(
            grow_boosted(train_df, columns, n_rows, settings, seed)
        ) as tree_iter:
            yield resume(1), resume
    else:
        yield Ensemble.fit(lines, columns, settings, seed, stop_on=validates), refit
