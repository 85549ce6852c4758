"""Test the command-line interface."""

import json
from datetime import UTC, datetime

import pytest
from trackflow import cli
from trackflow.sources.tables import get_table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for command in ([], *([name] for name in cli.get_commands())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: trackflow" in capsys.readouterr().out


def test_options_are_parsed_as_parameter_types():
    path_args = "--requests-path a --schemas-path b --output-folder c"
    args = cli.build_parser().parse_args(
        f"run-monitoring {path_args} --cutoff 2025-03-08 --threshold 0.2".split()
    )
    assert (args.cutoff, args.threshold, args.schema_version) == (
        datetime(2025, 3, 8, tzinfo=UTC),
        0.2,
        "1.0.0",
    )


def test_streaming_command_respects_files_per_batch(awkward_dir, tmp_path):
    path_args = [
        "--points-path",
        get_table_path(awkward_dir, "metric_points"),
        "--output-folder",
        str(tmp_path),
    ]
    cli.main(["run-gauge-stream", *path_args, "--files-per-batch", "1"])
    assert len(list((tmp_path / "gauges").iterdir())) == 2


def test_missing_input_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="No such data set.*raw_tracks"):
        cli.main(["top-artists", "--data-dir", str(tmp_path)])
