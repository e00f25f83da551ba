"""Physical plans stay on the JVM, read each input once and push filters into the scan."""

from __future__ import annotations

from langpulse import jobs
from langpulse.operators import cleaning, profiling
from langpulse.operators.profiling import profile_columns
from langpulse.plans import languages, quality, questions, repositories, weblog
from langpulse.sources.raw import read_raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_or_cartesian_nodes(spark, sf001):
    for job in (jobs.cleaned_posts, lambda s, r: jobs.cleaned(s, r, "commits")):
        text = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_clean_commits_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan_text(jobs.cleaned(spark, sf001, "commits"))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(author_id)" in text
    assert "sha" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_qa_panel_scans_posts_once(spark, sf001):
    text = plan_text(questions.qa_panel(jobs.cleaned_posts(spark, sf001)))
    assert text.count("posts.parquet") == 1


def test_profile_scans_its_table_once(spark, sf001):
    text = plan_text(profile_columns(jobs.cleaned(spark, sf001, "commits")))
    assert text.count("commits.parquet") == 1


def test_language_list_is_the_only_broadcast_hint(spark, sf001):
    text = jobs.cleaned_posts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("strategy=broadcast") == 1


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def test_no_plan_has_cartesian_products_or_python_nodes(spark, sf001):
    t = jobs.cleaned_tables(spark, sf001)
    langs = languages.top_languages(t["projects"])
    posts = read_raw(spark, sf001, "posts")
    log, accounts = read_raw(spark, sf001, "weblog"), read_raw(spark, sf001, "accounts")
    plans = {
        **repositories.all_metrics(t, langs),
        "panel": repositories.repository_panel(repositories.all_metrics(t, langs)),
        "active": repositories.active_users_per_year(t["commits"], t["pull_request_history"], t["pull_requests"]),
        "retention": repositories.contributor_retention(t["commits"], t["pull_request_history"],
                                                        t["pull_requests"], t["projects"], langs),
        "share": repositories.language_share_of_activity(t, posts, langs),
        "merge_rate": repositories.pull_request_merge_rate(t["pull_request_history"], t["pull_requests"],
                                                           t["projects"], langs),
        "qa": questions.qa_panel(cleaning.clean_posts(posts, langs)),
        "first_answer": questions.time_to_first_answer(posts, langs),
        "accepted": questions.accepted_answer_rate(posts, langs),
        "gap": languages.language_tag_gap(t["projects"], posts),
        "profile": profiling.profile_columns(t["commits"]),
        "orphans": quality.orphan_references(t, read_raw(spark, sf001, "users")),
        "repeats": quality.repeat_count(posts, "posts"),
        "ips": weblog.account_ips(log, accounts),
        "hours": weblog.requests_per_hour(log),
    }
    for name, df in plans.items():
        text = plan_text(df)
        assert not any(node in text for node in FORBIDDEN), name


def test_three_metrics_read_the_commits_once(spark, sf001, out):
    t = jobs.cleaned_tables(spark, sf001)
    counts = repositories.activity_counts(t["commits"], t["pull_request_history"], t["pull_requests"])
    text = plan_text(counts)
    assert text.count("/commits.parquet") == 1 and text.count("/pull_request_history.parquet") == 1
    langs = languages.top_languages(t["projects"])
    jobs.write_metric_reports(spark, t, langs, out)
    stored = repositories.activity_metrics(spark.read.parquet(f"{out}/activity"), t["projects"], langs)
    assert stored and all("/commits.parquet" not in plan_text(metric) for metric in stored.values())
