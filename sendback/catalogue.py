"""Registry of the library's reports, jobs and streams, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from sendback.plans.encodings import encoded_lines, evidence, folds, woe_maps
from sendback.plans.evaluation import past_models
from sendback.plans.exploration import comparisons, customers, overview, profiles
from sendback.plans.features import (
    feature_tables,
    feature_updates,
    line_features,
    price_features,
)
from sendback.plans.ingestion import csv_exports, line_updates
from sendback.plans.selection import feature_choice
from sendback.plans.training import (
    backtests,
    experiments,
    pilots,
    raw_scoring,
    scoring,
    tuning,
    workflows,
)
from sendback.streaming import live_features, live_lines, live_reports, live_scores


def _is_report(function: Callable) -> bool:
    """Check whether a function requires only ``spark`` and ``source`` and returns a DataFrame."""
    signature = inspect.signature(function)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )


def _discover_reports(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_report(function)
    }


REPORTS = _discover_reports(
    csv_exports,
    line_updates,
    profiles,
    comparisons,
    customers,
    overview,
    line_features,
    price_features,
    feature_tables,
    feature_updates,
    evidence,
    woe_maps,
    encoded_lines,
    folds,
    feature_choice,
    experiments,
    tuning,
    pilots,
    scoring,
    raw_scoring,
    workflows,
    backtests,
    past_models,
)

STREAMS = _discover_reports(live_lines, live_reports, live_features, live_scores)
