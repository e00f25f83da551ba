"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import re
from pathlib import Path

from langpulse.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = set(job_names())
    assert {"repository_metrics", "qa_metrics", "refresh_all_reports", "stream_num_commits"} <= names


def test_cli_runs_a_job(spark, sf001, out, capsys):
    main(["top_languages", sf001, "--out", out, "--show", "3"])
    printed = capsys.readouterr().out.splitlines()
    rows = [line for line in printed if line.startswith("|")]
    assert rows[0].strip("| ").startswith("language") and len(rows) == 4


def test_readme_lists_every_job():
    readme = (Path(__file__).resolve().parents[1] / "README.md").read_text()
    listed = set(re.findall(r"^\| `([a-z_]+)` \|", readme, re.M))
    assert listed == set(job_names())
