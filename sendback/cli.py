"""The ``sendback`` command-line interface.

Each subcommand builds a job from its arguments before starting Spark, so invalid parameters
fail fast.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from sendback.catalogue import REPORTS, STREAMS
from sendback.models.feature_sets import ENCODERS, FINAL_FEATURES, FeatureSet
from sendback.models.search import Budget, Choice
from sendback.models.settings import CRITERIA, FAMILIES
from sendback.models.stopping import PATIENCE
from sendback.operators.features import DEFAULT_OPTIONS, FeatureOptions
from sendback.operators.prices import AGGREGATES
from sendback.operators.splitting import SEED
from sendback.plans.encodings import woe_maps
from sendback.plans.exploration import overview
from sendback.plans.features import feature_tables, feature_updates, model_tables
from sendback.plans.ingestion import csv_exports, line_updates
from sendback.plans.selection import feature_choice
from sendback.plans.training import (
    backtests,
    experiments,
    raw_scoring,
    scoring,
    tuning,
    workflows,
)
from sendback.shop import CATEGORIES, DEFAULT_SHOP_RULES, ShopRules
from sendback.sources import schemas
from sendback.sources.scratch import scratch_scope
from sendback.sources.tables import Inputs, write_table
from sendback.sources.versions import get_current_version_path, new_version
from sendback.streaming.jobs import Pace
from sendback.streaming.live_exports import watch_export_folder

Job = Callable[[SparkSession], DataFrame | None]
Options = TypeVar("Options")

# Jobs run many similar queries in a row, so enlarge the codegen cache and disable Python call-site
# capture for column expressions. FAIR scheduling shares cores evenly between tuning trials.
SESSION_SETTINGS = {
    "spark.scheduler.mode": "FAIR",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ENCODINGS = {
    "log_odds": model_tables.LOG_ODDS_ENCODING,
    "mean": model_tables.MEAN_ENCODING,
}

# Jobs that take only input tables and an output root.
PLAIN_JOBS = {
    "explore": overview.explore_order_lines,
    "merge-updates": line_updates.merge_line_updates,
    "fit-woe": woe_maps.woe_map,
    "update-woe": woe_maps.update_woe_map,
    "select-features": feature_choice.select_features,
    "compare-encoders": experiments.compare_encoders,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in (REPORTS | STREAMS).items():
            print(f"{name:28}{_get_docstring_summary(function)}")
        return
    try:
        job = args.prepare(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("sendback").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"sendback {args.command}")
    if args.scratch:
        builder = builder.config("spark.checkpoint.dir", args.scratch)
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    with scratch_scope(spark):
        result_df = job(spark)
        if result_df is not None and args.show:
            result_df.show(args.show)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="sendback", description="Return analytics for order lines."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List all reports and streams.")

    def add_command(
        name: str,
        description: str,
        job_factory: Callable[[Namespace], Job],
        reads_inputs: bool = True,
        needs_output: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(prepare=job_factory)
        if reads_inputs:
            subparser.add_argument("--data", help="folder that holds <table>.parquet")
            for table in schemas.SCHEMAS_BY_TABLE:
                subparser.add_argument(f"--{table.replace('_', '-')}", metavar="PATH")
            _add_rules_argument(subparser)
        subparser.add_argument(
            "--scratch", help="shared folder, if spark.checkpoint.dir is not set"
        )
        subparser.add_argument(
            "--output", required=needs_output, help="root folder of the results"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        return subparser

    report = add_command(
        "report", "Run any report by name.", _make_report_job, needs_output=False
    )
    report.add_argument("name", choices=REPORTS, metavar="NAME")

    ingest = add_command(
        "ingest", "Validate and type a folder of CSV exports.", _make_ingest_job, False
    )
    ingest.add_argument("csv_folder")

    build = add_command(
        "build-features",
        "Build the feature table and the model tables.",
        _make_build_job,
    )
    _add_price_arguments(build)
    build.add_argument(
        "--learn-titles", action="store_true", help="take the titles from the data"
    )
    build.add_argument(
        "--encoding", choices=ENCODINGS, help="replace categories by scores"
    )
    build.add_argument(
        "--features", nargs="+", choices=CATEGORIES, help="categories to score"
    )
    build.add_argument(
        "--thresholds", nargs="+", type=int, help="one, or one per category"
    )
    build.add_argument("--correction", type=float)

    for name, job in PLAIN_JOBS.items():
        add_command(name, _get_docstring_summary(job), partial(_bind_job, job))

    update = add_command(
        "update-features",
        "Apply the change feed to the feature tables.",
        _make_update_job,
    )
    update.add_argument(
        "--shards", type=int, help="partitions per input that are replaced singly"
    )

    tune = add_command(
        "tune", "Search model settings, refit the best and test it.", _make_tune_job
    )
    tune.add_argument("study", choices=tuning.STUDIES)
    _add_budget_arguments(tune)
    tune.add_argument(
        "--criterion", nargs="+", choices=CRITERIA, help="of forests; one or both"
    )
    _add_feature_arguments(tune)

    stop_early = add_command(
        "stop-early",
        _get_docstring_summary(tuning.boosted_early_stopping),
        _make_early_stopping_job,
    )
    stop_early.add_argument(
        "--settings", help="a settings.json, whose trees are the most to grow"
    )
    stop_early.add_argument(
        "--patience", type=int, default=PATIENCE, help="trees to try past the best"
    )
    stop_early.add_argument("--seed", type=int, default=SEED)

    score_tuned = add_command(
        "score-tuned",
        _get_docstring_summary(workflows.score_with_tuned_settings),
        _make_score_tuned_job,
    )
    score_tuned.add_argument("family", choices=FAMILIES)
    _add_budget_arguments(score_tuned)

    _add_model_arguments(
        add_command(
            "fit-raw",
            _get_docstring_summary(raw_scoring.fit_raw_model),
            _make_fit_raw_job,
        )
    )

    score_raw = add_command(
        "score-raw",
        _get_docstring_summary(raw_scoring.apply_raw_model),
        _make_score_raw_job,
    )
    score_raw.add_argument("--model", required=True, help="the output root of fit-raw")

    serve = add_command(
        "serve", _get_docstring_summary(watch_export_folder), _make_serve_job, False
    )
    serve.add_argument("csv_folder")
    serve.add_argument("--model", required=True, help="the output root of fit-raw")
    _add_trigger_arguments(serve)

    score = add_command(
        "score", "Train on the labelled lines and score the others.", _score
    )
    _add_model_arguments(score)
    _add_feature_arguments(score)
    score.add_argument(
        "--features", help="a features.json that tune or tune-and-score wrote"
    )
    score.add_argument(
        "--tables", help="a folder that holds model_tables, to use as they are"
    )
    score.add_argument("--delivered-only", action="store_true")

    tune_and_score = add_command(
        "tune-and-score",
        _get_docstring_summary(workflows.tune_and_score),
        _make_tune_and_score_job,
    )
    _add_model_arguments(tune_and_score)
    _add_price_arguments(tune_and_score)
    tune_and_score.add_argument(
        "--encoders", nargs="+", choices=ENCODERS, default=ENCODERS
    )
    tune_and_score.add_argument(
        "--user-thresholds", nargs="+", type=int, default=workflows.USER_THRESHOLDS
    )

    backtest = add_command(
        "backtest",
        _get_docstring_summary(backtests.backtest_by_month),
        _make_backtest_job,
    )
    _add_model_arguments(backtest)
    _add_feature_arguments(backtest)

    score_csv = add_command(
        "score-csv",
        "Go from raw CSV exports to predictions.",
        _make_score_csv_job,
        False,
    )
    score_csv.add_argument("csv_folder")
    _add_rules_argument(score_csv)
    _add_price_arguments(score_csv)

    rescore = add_command(
        "rescore",
        "Score unlabelled lines with a saved model.",
        _make_rescore_job,
        False,
    )
    rescore.add_argument(
        "--model", required=True, help="a model folder that tune or score wrote"
    )
    rescore.add_argument(
        "--features", required=True, help="a folder that holds model_tables"
    )

    stream = add_command(
        "stream", "Keep a stored table current as files arrive.", _make_stream_job
    )
    stream.add_argument("name", choices=STREAMS)
    _add_trigger_arguments(stream)

    add_command(
        "locate",
        "Print the folder of the last finished run under --output.",
        _make_locate_job,
        False,
    )
    return parser


def _add_rules_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules", type=Path, help="a local JSON file that overrides shop rules"
    )


def _add_price_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--aggregates", nargs="+", choices=AGGREGATES)
    parser.add_argument(
        "--window", type=int, help="trading days of the rolling price levels"
    )


def _add_feature_arguments(parser: ArgumentParser) -> None:
    _add_price_arguments(parser)
    parser.add_argument("--encoder", choices=ENCODERS, help="how categories are scored")
    parser.add_argument(
        "--user-threshold", type=int, help="lines that earn a customer a score"
    )


def _add_model_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("family", choices=FAMILIES)
    parser.add_argument("--settings", help="a settings.json that tune wrote")
    parser.add_argument("--seed", type=int, default=SEED)


def _add_budget_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--trials", type=int)
    parser.add_argument("--max-trees", type=int)
    parser.add_argument("--wave", type=int, help="settings that are proposed together")
    parser.add_argument(
        "--sizes", type=int, help="tree counts to try each setting with"
    )
    parser.add_argument(
        "--side-by-side", type=int, help="settings to validate at a time"
    )
    parser.add_argument("--seed", type=int, default=SEED)


def _add_trigger_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--interval", help='keep running and poll this often, e.g. "1 minute"'
    )


def _budget(defaults: Budget, args: Namespace) -> Budget:
    field_names = ("trials", "max_trees", "wave", "sizes", "side_by_side")
    return _apply_overrides(
        defaults, **{name: getattr(args, name) for name in field_names}
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _parse_inputs(args: Namespace) -> Inputs:
    paths = {table: getattr(args, table) for table in schemas.SCHEMAS_BY_TABLE}
    if not args.data and not any(paths.values()):
        raise ValueError("give --data, or the paths of the input tables")
    return Inputs(args.data, **paths, rules=_load_rules(args))


def _load_rules(args: Namespace) -> ShopRules:
    return (
        ShopRules.from_document(json.loads(args.rules.read_bytes()))
        if args.rules
        else DEFAULT_SHOP_RULES
    )


def _parse_feature_options(defaults: FeatureOptions, args: Namespace) -> FeatureOptions:
    aggregates = args.aggregates and tuple(args.aggregates)
    return _apply_overrides(defaults, aggregates=aggregates, window=args.window)


def _parse_feature_set(defaults: FeatureSet, args: Namespace) -> FeatureSet:
    features = defaults.with_options(_parse_feature_options(defaults.options, args))
    if args.encoder:
        features = features.with_encoder(args.encoder)
    if args.user_threshold is not None:
        features = features.with_user_threshold(args.user_threshold)
    return features


def _apply_overrides(defaults: Options, **overrides) -> Options:
    """Return a copy of the dataclass with all non-``None`` overrides applied."""
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _bind_job(job: Callable[..., DataFrame], args: Namespace, **parameters) -> Job:
    return partial(job, source=_parse_inputs(args), output=args.output, **parameters)


def _make_report_job(args: Namespace) -> Job:
    source = _parse_inputs(args)

    def run(spark: SparkSession) -> DataFrame:
        report_df = REPORTS[args.name](spark, source)
        if not args.output:
            return report_df
        with new_version(spark, args.output) as version_dir:
            return write_table(report_df, f"{version_dir}/{args.name}")

    return run


def _make_ingest_job(args: Namespace) -> Job:
    return partial(
        csv_exports.ingest_csv_folder, csv_folder=args.csv_folder, output=args.output
    )


def _make_build_job(args: Namespace) -> Job:
    source, encoding = _parse_inputs(args), ENCODINGS.get(args.encoding)
    features, thresholds = (
        values and tuple(values) for values in (args.features, args.thresholds)
    )
    options = _parse_feature_options(
        FeatureOptions(learn_titles=args.learn_titles), args
    )
    if encoding:
        encoding = _apply_overrides(
            encoding.of_features(features or encoding.features),
            thresholds=(
                thresholds[0] if thresholds and len(thresholds) == 1 else thresholds
            ),
            correction=args.correction,
        )
    elif features or thresholds or args.correction is not None:
        raise ValueError("--features, --thresholds and --correction need an --encoding")
    publish = feature_tables.publish_feature_tables
    return lambda spark: publish(spark, source, args.output, options, encoding).full


def _make_tune_job(args: Namespace) -> Job:
    study = tuning.STUDIES[args.study]
    budget = _budget(study.budget, args)
    range_overrides = (
        {"criterion": Choice(tuple(args.criterion))} if args.criterion else {}
    )
    search_space = study.space.with_ranges(**range_overrides)
    features = _parse_feature_set(study.features, args)
    study = replace(study, space=search_space, features=features, budget=budget)
    return _bind_job(tuning.run_study, args, study=study, seed=args.seed)


def _make_update_job(args: Namespace) -> Job:
    if args.shards is not None and args.shards < 1:
        raise ValueError("--shards must be at least 1")
    return _bind_job(feature_updates.update_feature_tables, args, n_shards=args.shards)


def _make_early_stopping_job(args: Namespace) -> Job:
    job = _bind_job(
        tuning.boosted_early_stopping, args, seed=args.seed, patience=args.patience
    )
    if not args.settings:
        return job
    return lambda spark: job(
        spark, settings=scoring.load_settings(spark, "boosted", args.settings)
    )


def _make_score_tuned_job(args: Namespace) -> Job:
    budget = _budget(tuning.STUDIES[args.family].budget, args)
    job = workflows.score_with_tuned_settings
    return _bind_job(job, args, family=args.family, budget=budget, seed=args.seed)


def _make_fit_raw_job(args: Namespace) -> Job:
    return _bind_model_job(raw_scoring.fit_raw_model, args)


def _make_score_raw_job(args: Namespace) -> Job:
    return _bind_job(raw_scoring.apply_raw_model, args, model_root=args.model)


def _make_serve_job(args: Namespace) -> Job:
    trigger_config = Pace(args.files_per_batch, args.interval)
    return lambda spark: watch_export_folder(
        spark, args.csv_folder, args.model, args.output, trigger_config
    )


def _score(args: Namespace) -> Job:
    job = _bind_job(
        scoring.train_and_score,
        args,
        family=args.family,
        settings_path=args.settings,
        delivered_only=args.delivered_only,
        seed=args.seed,
        features=_parse_feature_set(FINAL_FEATURES, args),
        tables_folder=args.tables,
    )

    def run_with_saved_features(spark: SparkSession) -> DataFrame:
        return job(
            spark,
            features=_parse_feature_set(
                scoring.load_features(spark, args.features), args
            ),
        )

    return run_with_saved_features if args.features else job


def _bind_model_job(
    job: Callable[..., DataFrame], args: Namespace, **parameters
) -> Job:
    """Like ``_bind_job``, but also pass the model's hyperparameters and seed."""
    bound_job = _bind_job(job, args, seed=args.seed, **parameters)
    load_settings = partial(
        scoring.load_settings, family=args.family, path=args.settings
    )
    return lambda spark: bound_job(spark, settings=load_settings(spark))


def _make_tune_and_score_job(args: Namespace) -> Job:
    encoder_grid = {"encoders": args.encoders, "thresholds": args.user_thresholds}
    workflows.encoder_candidates(FINAL_FEATURES, **encoder_grid)
    options = _parse_feature_options(DEFAULT_OPTIONS, args)
    return _bind_model_job(
        workflows.tune_and_score, args, options=options, **encoder_grid
    )


def _make_backtest_job(args: Namespace) -> Job:
    return _bind_model_job(
        backtests.backtest_by_month,
        args,
        features=_parse_feature_set(FINAL_FEATURES, args),
    )


def _make_score_csv_job(args: Namespace) -> Job:
    return partial(
        workflows.score_csv_folder,
        csv_folder=args.csv_folder,
        output=args.output,
        rules=_load_rules(args),
        options=_parse_feature_options(workflows.LEARNED_TITLES, args),
    )


def _make_rescore_job(args: Namespace) -> Job:
    def run(spark: SparkSession) -> DataFrame:
        unlabelled_df = model_tables.read_model_tables(spark, args.features).unknown
        return scoring.score_from_saved(spark, args.model, unlabelled_df, args.output)

    return run


def _make_stream_job(args: Namespace) -> Job:
    return _bind_job(
        STREAMS[args.name], args, pace=Pace(args.files_per_batch, args.interval)
    )


def _make_locate_job(args: Namespace) -> Job:
    return lambda spark: print(get_current_version_path(spark, args.output))
