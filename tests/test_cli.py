"""Test the command-line interface."""

from datetime import date

import pytest

from revisit.cli import build_parser, main


def test_cli_options_match_job_parameters():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["features_before_cutoff", "in", "--cutoffs", "2025-06-01"]
    ).cutoffs == [date(2025, 6, 1)]
    args = parse_args(
        ["predict_with_trees", "in", "--layout", "full", "--patience", "5"]
    )
    assert (args.input_dir, args.layout, args.patience, args.rounds) == (
        "in",
        "full",
        5,
        1000,
    )


def test_invalid_input_exits_with_error_message(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["log_clean", awkward_dir, "--strict"])
    assert "malformed time stamp" in capsys.readouterr().err
