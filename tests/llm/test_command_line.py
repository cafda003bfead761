import runpy
import sys

import pytest

from fleetbell.llm.queries import REPORTS


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_prints_help(report, monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["fleetbell.llm", report.__name__, "--help"])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("fleetbell.llm", run_name="__main__")
    assert "--data-dir" in capsys.readouterr().out
