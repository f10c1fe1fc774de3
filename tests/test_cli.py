"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from reelwise import cli
from reelwise.jobs import all_jobs
from reelwise.sources.releases import Table
from reelwise.sources.schemas import SOURCE_LAYOUTS


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["user_history", "--input", "anywhere", "--set", "kay=3"])
    assert "has no setting kay" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert re.findall("(?m)^### (.*)", guide) == list(all_jobs())
