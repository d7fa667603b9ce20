"""Tests for the command-line interface."""

import json

import pytest

from sendback.cli import main
from sendback.models.predictor import ReturnPredictor
from sendback.plans.features.model_tables import read_model_tables
from sendback.sources.versions import get_current_version_path
from tests.comparing import assert_matches_definition


def test_report_is_printed_and_saved_and_locate_prints_its_path(
    spark, shop, tmp_path, capsys
):
    main(["report", "key_overlap", "--data", shop, "--output", str(tmp_path)])
    main(["locate", "--output", str(tmp_path)])
    *report_lines, version_path = capsys.readouterr().out.splitlines()
    assert any("brand_id" in line for line in report_lines)
    assert_matches_definition(
        spark.read.parquet(f"{version_path}/key_overlap"), shop, "key_overlap"
    )


def test_build_features_applies_options(spark, shop, tmp_path):
    options = "--aggregates max --encoding mean --features user_id brand_id --thresholds 3".split()
    main(["build-features", "--data", shop, "--output", str(tmp_path), *options])
    known_df = read_model_tables(
        spark, get_current_version_path(spark, f"{tmp_path}/mean")
    ).known
    assert "mean_ref_price" not in known_df.columns
    assert known_df.columns[-3:] == [
        "rolling_max_ref_price",
        "ce_user_id",
        "ce_brand_id",
    ]


def test_rescore_reproduces_predictions(spark, shop, tmp_path):
    settings_path, score_dir, rescore_dir = (
        str(tmp_path / name) for name in ("settings.json", "a", "b")
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"family": "forest", "trees": 3})
    )
    main(
        [
            "score",
            "forest",
            "--data",
            shop,
            "--settings",
            settings_path,
            "--output",
            score_dir,
        ]
    )
    version_path = get_current_version_path(spark, score_dir)
    main(
        [
            "rescore",
            "--model",
            f"{version_path}/model",
            "--features",
            version_path,
            "--output",
            rescore_dir,
        ]
    )
    original, rescored = (
        set(
            spark.read.text(
                f"{get_current_version_path(spark, root)}/predictions.csv"
            ).collect()
        )
        for root in (score_dir, rescore_dir)
    )
    assert original == rescored and len(original) > 1


def test_build_features_loads_rules_file_and_learns_titles(spark, awkward, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"summer_sale": ["2000-01-01", "2100-01-01"], "titles": []})
    )
    options = ["--rules", str(rules_path), "--learn-titles"]
    main(["build-features", "--data", awkward, "--output", str(tmp_path), *options])
    known_df = read_model_tables(
        spark, get_current_version_path(spark, f"{tmp_path}/plain")
    ).known
    assert {"title_mr", "title_mr_2"} <= set(known_df.columns)
    assert known_df.filter("summer_sale = 0").isEmpty()


@pytest.mark.parametrize("encoder", ["none", "mean --user-threshold 7"])
def test_tuning_options_propagate_to_scoring_model(spark, shop, tmp_path, encoder):
    study_dir = str(tmp_path / "study")
    scores_dir = str(tmp_path / "scores")
    options = f"--trials 1 --max-trees 2 --criterion entropy --aggregates mean --encoder {encoder}"
    main(["tune", "forest", "--data", shop, "--output", study_dir, *options.split()])
    tuned_path = get_current_version_path(spark, study_dir)
    config_args = [
        "--settings",
        f"{tuned_path}/settings.json",
        "--features",
        f"{tuned_path}/features.json",
    ]
    main(
        [
            "score",
            "forest",
            "--data",
            "nowhere",
            "--tables",
            tuned_path,
            "--output",
            scores_dir,
            *config_args,
        ]
    )

    model = ReturnPredictor.load(
        spark, f"{get_current_version_path(spark, scores_dir)}/model"
    )
    assert model.ensemble.settings.criterion == "entropy"
    assert model.ensemble.columns[10:12] == ("mean_ref_price", "rolling_mean_ref_price")
    if encoder == "none":
        assert model.scores is None and len(model.ensemble.columns) == 12
    else:
        assert (model.scores.encoding.method, model.scores.encoding.thresholds[0]) == (
            "mean",
            7,
        )


@pytest.mark.parametrize(
    "arguments",
    [
        "build-features --data in --window 0",
        "build-features --data in --thresholds 5",
        "build-features --data in --encoding mean --thresholds 5 5",
        "tune forest --data in --trials 0",
        "tune boosted --data in --criterion entropy",
        "tune forest --data in --encoder none --user-threshold 3",
        "tune-and-score forest --data in --user-thresholds 0",
        "backtest forest --data in --rules missing.json",
        "score-csv in --window 0",
        "score svm --data in",
        "explore",
    ],
)
def test_rejects_invalid_arguments_without_writing_output(arguments, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments.split(), "--output", str(tmp_path)])
    assert list(tmp_path.iterdir()) == []
