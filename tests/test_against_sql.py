"""Every job with a SQL statement of its result equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import inspect

import pytest

from langpulse import jobs
from langpulse.operators import cleaning, forks, profiling, trend, versions
from langpulse.plans import communities, friendliness, languages, quality, questions, repositories, weblog
from tests.conftest import assert_same, duck_over

CASES = [
    (jobs.clean_users, cleaning.clean_table_sql("users")),
    (jobs.clean_projects, cleaning.clean_table_sql("projects")),
    (jobs.clean_project_languages, cleaning.clean_table_sql("project_languages")),
    (jobs.clean_pull_requests, cleaning.clean_table_sql("pull_requests")),
    (jobs.clean_commits, cleaning.clean_table_sql("commits")),
    (jobs.clean_pull_request_history, cleaning.clean_table_sql("pull_request_history")),
    (jobs.clean_issues, cleaning.clean_table_sql("issues")),
    (jobs.clean_issue_events, cleaning.clean_table_sql("issue_events")),
    (jobs.clean_posts, cleaning.CLEAN_POSTS_SQL),
    (jobs.clean_repository_dump, quality.CLEAN_REPOSITORY_DUMP_SQL),
    (jobs.rejected_rows, quality.REJECTED_ROWS_SQL),
    (jobs.profile_repository_tables, profiling.PROFILE_REPOSITORY_TABLES_SQL),
    (jobs.profile_posts, profiling.PROFILE_POSTS_SQL),
    (jobs.profile_raw_users, profiling.RAW_USERS_PROFILE_SQL),
    (jobs.requests_per_user, weblog.REQUESTS_PER_USER_SQL),
    (jobs.visit_frequency, weblog.VISIT_FREQUENCY_SQL),
    (jobs.account_ips, weblog.ACCOUNT_IPS_SQL),
    (jobs.so_num_questions, questions.SO_NUM_QUESTIONS_SQL),
    (jobs.so_num_answers, questions.SO_NUM_ANSWERS_SQL),
    (jobs.so_num_users, questions.SO_NUM_USERS_SQL),
    (jobs.so_total_score, questions.SO_TOTAL_SCORE_SQL),
    (jobs.so_unanswered_questions, questions.SO_UNANSWERED_QUESTIONS_SQL),
    (jobs.so_avg_response_time, questions.SO_AVG_RESPONSE_TIME_SQL),
    (jobs.qa_metrics, questions.QA_METRICS_SQL),
    (jobs.so_totals_per_year, questions.SO_TOTALS_PER_YEAR_SQL),
    (jobs.tag_counts, questions.TAG_COUNTS_SQL),
    (jobs.language_tag_gap, languages.LANGUAGE_TAG_GAP_SQL),
    (jobs.top_languages, languages.TOP_LANGUAGES_SQL),
    (jobs.num_projects, repositories.NUM_PROJECTS_SQL),
    (jobs.num_commits, repositories.NUM_COMMITS_SQL),
    (jobs.num_users, repositories.NUM_USERS_SQL),
    (jobs.num_pull_requests, repositories.NUM_PULL_REQUESTS_SQL),
    (jobs.num_pending_issues, repositories.NUM_PENDING_ISSUES_SQL),
    (jobs.repository_metrics, repositories.REPOSITORY_METRICS_SQL),
    (jobs.merge_metric_reports, repositories.REPOSITORY_METRICS_SQL),
    (jobs.language_panel, repositories.LANGUAGE_PANEL_SQL),
    (jobs.contributors_per_period, communities.CONTRIBUTORS_PER_PERIOD_SQL),
    (jobs.recent_contributors, communities.RECENT_CONTRIBUTORS_SQL),
    (jobs.language_migration, communities.LANGUAGE_MIGRATION_SQL),
    (jobs.commit_year_histogram, repositories.COMMIT_YEAR_HISTOGRAM_SQL),
    (jobs.project_commits_per_year, repositories.PROJECT_COMMITS_PER_YEAR_SQL),
    (jobs.top_projects_by_commits, repositories.TOP_PROJECTS_BY_COMMITS_SQL),
    (jobs.pull_request_actions, repositories.PULL_REQUEST_ACTIONS_SQL),
    (jobs.active_users_per_year, repositories.ACTIVE_USERS_PER_YEAR_SQL),
    (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (jobs.repeated_rows, quality.REPEATED_ROWS_SQL),
    (jobs.fork_roots, forks.FORK_ROOTS_SQL),
    (jobs.language_trend_fit, trend.LANGUAGE_TREND_FIT_SQL),
    (jobs.upsert_posts, versions.UPSERT_POSTS_SQL),
    (jobs.stream_clean_commits, cleaning.clean_table_sql("commits")),
    (jobs.stream_num_commits, repositories.NUM_COMMITS_SQL),
    (jobs.stream_requests_per_user, weblog.REQUESTS_PER_USER_SQL),
    (jobs.stream_requests_per_hour, weblog.REQUESTS_PER_HOUR_SQL),
    (jobs.stream_qa_metrics, questions.QA_METRICS_SQL),
    (jobs.stream_upsert_posts, versions.STREAM_UPSERT_POSTS_SQL),
    (jobs.refresh_all_reports, jobs.REFRESH_ALL_REPORTS_SQL),
    (jobs.accepted_answer_rate, questions.ACCEPTED_ANSWER_RATE_SQL),
    (jobs.contributor_retention, repositories.CONTRIBUTOR_RETENTION_SQL),
    (jobs.project_lifetime, communities.PROJECT_LIFETIME_SQL),
    (jobs.newcomer_share, communities.NEWCOMER_SHARE_SQL),
    (jobs.core_contributors, communities.CORE_CONTRIBUTORS_SQL),
    (jobs.shared_contributors, communities.SHARED_CONTRIBUTORS_SQL),
    (jobs.contributor_countries, communities.CONTRIBUTOR_COUNTRIES_SQL),
    (jobs.language_code_size, communities.LANGUAGE_CODE_SIZE_SQL),
    (jobs.first_question_reception, communities.FIRST_QUESTION_RECEPTION_SQL),
    (jobs.language_rank_changes, repositories.LANGUAGE_RANK_CHANGES_SQL),
    (jobs.fork_activity_by_language, repositories.FORK_ACTIVITY_BY_LANGUAGE_SQL),
    (jobs.language_share_of_activity, repositories.LANGUAGE_SHARE_OF_ACTIVITY_SQL),
    (jobs.pull_request_merge_rate, repositories.PULL_REQUEST_MERGE_RATE_SQL),
    (jobs.issue_close_time, repositories.ISSUE_CLOSE_TIME_SQL),
    (jobs.open_issue_backlog, repositories.OPEN_ISSUE_BACKLOG_SQL),
    (jobs.answering_community, communities.ANSWERING_COMMUNITY_SQL),
    (jobs.first_pull_request_reception, communities.FIRST_PULL_REQUEST_RECEPTION_SQL),
    (jobs.contributor_networks, communities.CONTRIBUTOR_NETWORKS_SQL),
    (jobs.language_friendliness, friendliness.LANGUAGE_FRIENDLINESS_SQL),
]


def _run(job, spark, root, out):
    if "out" in inspect.signature(job).parameters:
        return job(spark, root, out=out)
    return job(spark, root)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, sf001, duck, out, job, sql):
    assert_same(_run(job, spark, sf001, out), duck, sql)


ODD_CASES = CASES


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_matches_sql_on_dirty_tables(spark, odd, out, job, sql):
    con = duck_over(odd)
    try:
        assert_same(_run(job, spark, odd, out), con, sql)
    finally:
        con.close()


def test_time_to_first_answer(spark, sf001, duck):
    df = jobs.time_to_first_answer(spark, sf001)
    exact = df.drop("p50_days_to_first_answer")
    assert_same(exact, duck, questions.TIME_TO_FIRST_ANSWER_SQL)
    medians = duck.execute(questions.TIME_TO_FIRST_ANSWER_SQL.replace(
        "avg(CAST(answered_at AS DATE) - CAST(created_at AS DATE)) AS avg_days_to_first_answer",
        "list(CAST(answered_at AS DATE) - CAST(created_at AS DATE)) AS days")).fetchall()
    got = {(r.year, r.language): r.p50_days_to_first_answer for r in df.collect()}
    for year, language, _, answered, days in medians:
        values = sorted(d for d in days if d is not None)
        if not values:
            assert got[(year, language)] is None
            continue
        ranks = [i for i, d in enumerate(values) if d == got[(year, language)]]
        assert ranks and min(abs(i - 0.5 * answered) for i in ranks + [ranks[-1] + 1]) <= max(1, 0.01 * answered)
