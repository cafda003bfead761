"""Tests for the command-line interface."""

import pytest

from fleetbell import cli
from fleetbell.catalog import all_jobs
from fleetbell.interval import Interval
from tests.support import WEBHOOK_URL, at, make_edge_case_inbox, collect_sorted_values


@pytest.mark.parametrize("name", all_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])
    assert "--data-dir" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    argv = [
        "alert_catch_up",
        "--data-dir",
        "x",
        "--until",
        "2024-01-31T05:30+05:30",
        "--lookback",
        "2 hours",
    ]
    options = cli.build_parser().parse_args([*argv, "--keywords", "power cut", "gas"])
    assert (options.until, options.lookback, options.keywords) == (
        at(0),
        Interval(2, "hour"),
        ["power cut", "gas"],
    )


def test_alert_job_requires_webhook_url(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            ["run_alert_job", "--data-dir", "x", "--out-dir", "y", "--poll-at", "now"]
        )
    assert "required: --webhook-url" in capsys.readouterr().err


def test_job_runs_and_saves_result(spark, fleet, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    path_args = [
        "--data-dir",
        fleet(**make_edge_case_inbox()),
        "--out-dir",
        out_dir,
        "--save",
        f"{out_dir}/result",
    ]
    cli.main(
        [
            "run_alert_job",
            *path_args,
            "--poll-at",
            "2024-01-31",
            "--webhook-url",
            WEBHOOK_URL,
            "--transport",
            "none",
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(f"{out_dir}/result"), "message_id"
    ) == [4, 5, 6, 11, 13]
