"""Tests for the command-line interface."""

import json

import pytest

from reelchatter.cli import main
from tests.support import collect_rows


def test_list_prints_plan_descriptions(capsys):
    main(["list"])
    assert "episode_summary             Number of comments" in capsys.readouterr().out


def test_run_passes_parameters_and_saves_output(spark, data_dir, tmp_path):
    main(["run", "filter_episode", data_dir, "episode=2", "--save", f"{tmp_path}/out"])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out").select("episode").distinct()
    ) == [(2,)]
    with pytest.raises(SystemExit, match="takes episode"):
        main(["run", "filter_episode", data_dir, "season=2"])


def test_export_sorts_by_title_and_episode_and_never_overwrites(
    spark, data_dir, tmp_path
):
    command = ["run", "episode_counts_export", data_dir, f"output={tmp_path}/out"]
    main(command)
    exported = [path.read_bytes().splitlines() for path in tmp_path.rglob("*.json")]
    assert exported
    for lines in exported:
        sort_keys = [
            (row["title_key"], row["record"]["集数"]) for row in map(json.loads, lines)
        ]
        assert sort_keys == sorted(sort_keys)
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_train_reads_csv_directory(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        'evaluation,label\n"好\n看",good\n,good\n', "utf-8-sig"
    )
    (tmp_path / "csv/b.csv").write_text("label,evaluation\nbad,差\nbad,很差\n", "utf-8")
    main(["train", f"{tmp_path}/csv", f"{tmp_path}/out"])
    predictions_df = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert collect_rows(predictions_df, "file_id", "model_text") == [
        (1, "好\n看"),
        (2, "差"),
        (2, "很差"),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_records")
    assert collect_rows(rejected_df, "reject_reason") == [("no_text",)]
