"""The staged refresh resumes after a stop: unfinished stages and everything after them are redone."""

from __future__ import annotations

import os

from langpulse import jobs
from tests.conftest import rows_of


def test_refresh_resumes_after_a_stop(spark, sf001, out):
    first = rows_of(jobs.refresh_all_reports(spark, sf001, out=out))
    # Simulate a run stopped while writing the cleaned posts: its commit marker is missing.
    os.remove(f"{out}/cleaned/posts/_SUCCESS")
    before = os.path.getmtime(f"{out}/cleaned/commits/_SUCCESS")
    panel_before = os.path.getmtime(f"{out}/analysis/qa_metrics/_SUCCESS")
    again = rows_of(jobs.refresh_all_reports(spark, sf001, out=out))
    assert again == first
    assert os.path.exists(f"{out}/cleaned/posts/_SUCCESS")
    assert os.path.getmtime(f"{out}/cleaned/commits/_SUCCESS") == before
    assert os.path.getmtime(f"{out}/analysis/qa_metrics/_SUCCESS") > panel_before


def test_refresh_without_resume_redoes_every_stage(spark, sf001, out):
    jobs.refresh_all_reports(spark, sf001, out=out)
    before = os.path.getmtime(f"{out}/cleaned/commits/_SUCCESS")
    again = rows_of(jobs.refresh_all_reports(spark, sf001, out=out, resume=False))
    assert os.path.getmtime(f"{out}/cleaned/commits/_SUCCESS") > before
    assert len(again) == 17


def test_refresh_redoes_what_other_parameters_or_jobs_made(spark, sf001, out):
    first = rows_of(jobs.refresh_all_reports(spark, sf001, out=out))
    jobs.clean_commits(spark, sf001, out=out, years=(2010, 2011))
    assert rows_of(jobs.refresh_all_reports(spark, sf001, out=out)) == first
    assert rows_of(jobs.refresh_all_reports(spark, sf001, out=out, years=(2010, 2011), n=5)) != first
