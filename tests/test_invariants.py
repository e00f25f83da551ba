"""Properties every result must keep, whatever the data, the session time zone or the partitioning."""

from __future__ import annotations

import inspect
import tempfile
from functools import reduce

import pytest
from pyspark.sql import functions as F

from langpulse import jobs
from langpulse.plans import questions, repositories
from langpulse.plans.languages import top_languages
from tests.conftest import rows_of


def test_panel_keys_unique_and_unanswered_within_questions(spark, sf001, out):
    for panel in (jobs.repository_metrics(spark, sf001, out=out), jobs.qa_metrics(spark, sf001, out=out)):
        assert panel.groupBy("year", "language").count().where("count > 1").count() == 0
    qa = jobs.qa_metrics(spark, sf001, out=out)
    assert qa.where(F.col("so_unanswered_questions") > F.coalesce("so_num_questions", F.lit(0))).count() == 0


def test_profile_categories_add_up(spark, sf001, out):
    prof = jobs.profile_repository_tables(spark, sf001, out=out)
    bad = prof.where(F.col("num_nulls") + F.col("num_spaces") + F.col("num_blanks") + F.col("count")
                     != F.col("num_rows"))
    assert bad.count() == 0


def test_qa_panel_equals_outer_join_of_single_measures(spark, sf001):
    posts = jobs.cleaned_posts(spark, sf001)
    singles = [questions.qa_metric(posts, m) for m in questions.QA_MEASURES]
    joined = reduce(lambda a, b: a.join(b, ["year", "language"], "full"), singles)
    panel = questions.qa_panel(posts)
    assert rows_of(joined.select(*panel.columns)) == rows_of(panel)


def test_repository_panel_equals_outer_join_of_single_metrics(spark, sf001):
    tables = jobs.cleaned_tables(spark, sf001)
    metrics = repositories.all_metrics(tables, top_languages(tables["projects"]))
    frames = [metrics[name].withColumnRenamed(name, column) for name, column in repositories.METRIC_COLUMNS]
    joined = reduce(lambda a, b: a.join(b, ["year", "language"], "full"), frames)
    panel = repositories.repository_panel(metrics)
    assert rows_of(joined.select(*panel.columns)) == rows_of(panel)


@pytest.mark.parametrize("job", [jobs.so_avg_response_time, jobs.num_users, jobs.stream_requests_per_hour,
                                 jobs.so_totals_per_year],
                         ids=lambda j: j.__name__)
def test_results_independent_of_time_zone_and_partitioning(spark, sf001, job):
    def run():
        kwargs = {"out": tempfile.mkdtemp(prefix="tz-")} if "out" in inspect.signature(job).parameters else {}
        return rows_of(job(spark, sf001, **kwargs))

    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    base = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert shifted == base
