"""Hand-made cases for each cleaning and metric rule. All rows here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from langpulse.functions.columns import log_request_time
from langpulse.operators import cleaning
from langpulse.operators.profiling import profile_columns
from langpulse.plans import communities, languages, questions, repositories, weblog
from langpulse.sources.schemas import CLEANED_SCHEMAS, RAW_SCHEMAS

T = datetime


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def cleaned_df(spark, table, rows):
    return spark.createDataFrame(rows, CLEANED_SCHEMAS[table])


def post(pid, ptype, created, tags, answers=None, score=1, owner=1, closed=None, last="2020-01-01T00:00:00.000"):
    return (pid, ptype, None, None, created, score, None, "b", owner, None, None, None, last, None, tags,
            answers, 0, None, closed, None)


def langs(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "language string")


def test_unanswered_counts_only_zero_answer_questions(spark):
    posts = raw(spark, "posts", [
        post(1, 1, "2015-01-01T10:00:00.000", "<go>", answers=0),
        post(2, 1, "2015-01-01T10:00:00.000", "<go>", answers=2),
        post(3, 1, "2015-01-01T10:00:00.000", "<go>", answers=None),
    ])
    panel = questions.qa_panel(cleaning.clean_posts(posts, langs(spark, "go"))).collect()[0]
    assert (panel.so_num_questions, panel.so_num_answers, panel.so_unanswered_questions) == (3, 2, 1)


def test_unanswered_is_zero_not_null(spark):
    posts = raw(spark, "posts", [post(1, 1, "2015-01-01T10:00:00.000", "<go>", answers=4)])
    panel = questions.qa_panel(cleaning.clean_posts(posts, langs(spark, "go"))).collect()[0]
    assert panel.so_unanswered_questions == 0


@pytest.mark.parametrize("created,closed,expected", [
    ("2015-01-01T23:59:00.000", "2015-01-02T00:01:00.000", 1 / 3600),
    ("2015-01-01T08:00:00.000", "2015-01-01T20:00:00.000", 0.0),
    ("2015-01-01T08:00:00.000", None, None),
])
def test_response_time_counts_date_boundaries(spark, created, closed, expected):
    posts = raw(spark, "posts", [post(1, 1, created, "<go>", answers=1, closed=closed)])
    value = questions.qa_panel(cleaning.clean_posts(posts, langs(spark, "go"))).collect()[0].so_avg_response_time
    assert value == (pytest.approx(expected) if expected is not None else None)


def test_top_languages_breaks_ties_by_language(spark):
    projects = cleaned_df(spark, "projects", [(1, 1, "go", 2015), (2, 1, "c", 2015)])
    assert [r.language for r in languages.top_languages(projects, 1).collect()] == ["c"]


def test_multi_word_language_matches_no_tag(spark):
    posts = raw(spark, "posts", [post(1, 1, "2015-01-01T10:00:00.000", "<emacs-lisp>", answers=1)])
    assert cleaning.clean_posts(posts, langs(spark, "emacs lisp")).count() == 0


def _events(spark, rows):
    return cleaned_df(spark, "issue_events", rows)


def test_reopened_issue_is_not_pending(spark):
    issues = cleaned_df(spark, "issues", [(1, 10, 1, 2015)])
    events = _events(spark, [(100, 1, "closed", 2016), (101, 1, "reopened", 2016)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    assert repositories.num_pending_issues(issues, events, projects, langs(spark, "go")).count() == 0


def test_issue_closed_after_range_stays_pending(spark):
    issues = raw(spark, "issues", [(1, 10, None, None, 0, None, T(2019, 5, 1), "1")])
    events = raw(spark, "issue_events", [("100", 1, 5, "closed", None, T(2020, 1, 2))])
    clean_i = cleaning.clean_table(issues, "issues")
    clean_e = cleaning.clean_table(events, "issue_events")
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    rows = repositories.num_pending_issues(clean_i, clean_e, projects, langs(spark, "go")).collect()
    assert [(r.year, r.num_pending_issues) for r in rows] == [(2019, 1)]


def test_two_openings_count_twice_but_one_user(spark):
    history = cleaned_df(spark, "pull_request_history", [(1, 7, "opened", 5, 2015), (2, 7, "opened", 5, 2015)])
    prs = cleaned_df(spark, "pull_requests", [(7, 11, 10, 1, 2, 1)])
    commits = cleaned_df(spark, "commits", [])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    go = langs(spark, "go")
    assert repositories.num_pull_requests(history, prs, projects, go).collect()[0].num_pull_requests == 2
    assert repositories.num_users(commits, history, prs, projects, go).collect()[0].num_users == 1


def test_missing_measure_is_null(spark):
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2015)])
    commits = cleaned_df(spark, "commits", [(1, 5, 6, 10, 2014)])
    empty_h = cleaned_df(spark, "pull_request_history", [])
    tables = {"projects": projects, "commits": commits, "pull_request_history": empty_h,
              "pull_requests": cleaned_df(spark, "pull_requests", []),
              "issues": cleaned_df(spark, "issues", []), "issue_events": _events(spark, [])}
    panel = repositories.repository_panel(repositories.all_metrics(tables, langs(spark, "go")))
    row2014 = panel.where("year = 2014").collect()[0]
    assert row2014.num_projects is None and row2014.num_commits == 1


def test_group_with_only_answers_has_null_questions_but_score(spark):
    posts = raw(spark, "posts", [post(1, 2, "2015-01-01T10:00:00.000", "<go>", score=7)])
    row = questions.qa_panel(cleaning.clean_posts(posts, langs(spark, "go"))).collect()[0]
    assert row.so_num_questions is None and row.so_total_score == 7


def test_large_ids_kept(spark):
    commits = raw(spark, "commits", [(3_000_000_000, "s", 3_000_000_001, 1, 2, T(2015, 1, 1))])
    assert cleaning.clean_table(commits, "commits").collect()[0].commit_id == 3_000_000_000


def test_project_language_rules(spark):
    projects = raw(spark, "projects", [
        (1, "u", 1, "n", None, "\\N", T(2015, 1, 1), None, 0, None),
        (2, "u", 1, "n", None, "a\\Nb", T(2015, 1, 1), None, 0, None),
        (3, "u", 1, "n", None, "", T(2015, 1, 1), None, 0, None),
        (4, "u", 1, "n", None, "Go", T(2015, 1, 1), None, 0, None),
        (5, "u", 1, "n", None, "Go ", T(2015, 1, 1), 4, 1, None),
    ])
    kept = sorted(r.language for r in cleaning.clean_table(projects, "projects").collect())
    assert kept == ["go", "go "]
    reasons = {r.id: r.reason for r in cleaning.rejected_rows(projects, "projects").collect()}
    assert reasons == {1: "marker", 2: "marker", 3: "null"}


def test_string_profile(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("  ",), ("abc",)], "s string")
    r = profile_columns(df).collect()[0]
    assert (r.num_rows, r.num_nulls, r.num_spaces, r.num_blanks, r["count"], r["min"], r["max"], r.num_distinct) \
        == (5, 1, 1, 1, 2, 0, 3, 4)


def test_empty_profile(spark):
    r = profile_columns(spark.createDataFrame([], "n bigint, s string")).collect()
    assert [(x.num_rows, x.num_nulls, x["min"], x["max"], x.num_distinct) for x in r] == [(0, 0, None, None, 0)] * 2


def test_double_profile_counts_nan_as_missing_and_one_value(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,)], "d double")
    r = profile_columns(df).collect()[0]
    assert (r.data_type, r.num_nulls, r.num_distinct, r["min"]) == ("DoubleType", 3, 2, None)


def test_year_range_applies_to_commits_not_posts(spark):
    commits = raw(spark, "commits", [(i, "s", 1, 1, 1, T(y, 6, 1)) for i, y in enumerate([2006, 2007, 2019, 2020])])
    assert sorted(r.year for r in cleaning.clean_table(commits, "commits").collect()) == [2007, 2019]
    posts = raw(spark, "posts", [post(1, 1, "2020-03-01T10:00:00.000", "<go>", answers=1)])
    assert cleaning.clean_posts(posts, langs(spark, "go")).collect()[0].year == 2020


def test_deleted_fork_with_null_description_kept(spark):
    projects = raw(spark, "projects", [(1, "u", 1, "n", None, "Go", T(2015, 1, 1), 9, 1, None)])
    assert cleaning.clean_table(projects, "projects").count() == 1


def test_account_ips_keeps_repeats_and_skips_short_lines(spark):
    log = spark.createDataFrame([
        ("1.1.1.1 - 7 [01/May/2019:01:00:00 +0000] x",),
        ("1.1.1.1 - 7 [01/May/2019:02:00:00 +0000] x",),
        ("2.2.2.2 - 8 [01/May/2019:02:00:00 +0000] x",),
        ("3.3.3.3 -",),
    ], "line string")
    accounts = spark.createDataFrame([("7,a,b",), (" 8,c,d",)], "line string")
    rows = weblog.account_ips(log, accounts).collect()
    assert [(r.user_id, r.ips) for r in rows] == [("7", ["1.1.1.1", "1.1.1.1"])]
    lines = [r.value for r in weblog.account_ip_lines(weblog.account_ips(log, accounts)).collect()]
    assert lines == ["(7,List(1.1.1.1, 1.1.1.1))"]


def test_history_joins_on_pull_request_id_not_number(spark):
    prs = cleaned_df(spark, "pull_requests", [(7, 11, 10, 1, 2, 1)])
    history = cleaned_df(spark, "pull_request_history", [(1, 7, "opened", 5, 2015), (2, 1, "opened", 6, 2015)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    rows = repositories.num_pull_requests(history, prs, projects, langs(spark, "go")).collect()
    assert rows[0].num_pull_requests == 1


def test_author_in_two_projects_counts_once(spark):
    commits = cleaned_df(spark, "commits", [(1, 5, 6, 10, 2015), (2, 5, 9, 11, 2015)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014), (11, 1, "go", 2014)])
    empty_h = cleaned_df(spark, "pull_request_history", [])
    prs = cleaned_df(spark, "pull_requests", [])
    rows = repositories.num_users(commits, empty_h, prs, projects, langs(spark, "go")).collect()
    assert rows[0].num_users == 1


def test_pull_request_counts_under_base_language(spark):
    prs = cleaned_df(spark, "pull_requests", [(7, 11, 10, 1, 2, 1)])
    history = cleaned_df(spark, "pull_request_history", [(1, 7, "opened", 5, 2015)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014), (11, 1, "c", 2014)])
    rows = repositories.num_pull_requests(history, prs, projects, langs(spark, "go", "c")).collect()
    assert [(r.language, r.num_pull_requests) for r in rows] == [("go", 1)]


def test_tags_explode_and_null_tags_give_nothing(spark):
    posts = raw(spark, "posts", [post(1, 1, "2015-01-01T10:00:00.000", "<c#><c++>", answers=1),
                                 post(2, 1, "2015-01-01T10:00:00.000", None, answers=1)])
    rows = cleaning.clean_posts(posts, langs(spark, "c#", "c++")).collect()
    assert sorted(r.language for r in rows) == ["c#", "c++"]


def test_unreadable_creation_date_gives_null_year(spark):
    posts = raw(spark, "posts", [post(1, 1, "0000-00-00T00:00:00", "<go>", answers=0)])
    rows = cleaning.clean_posts(posts, langs(spark, "go")).collect()
    assert rows[0].year is None and rows[0].created_at is None
    assert questions.qa_panel(cleaning.clean_posts(posts, langs(spark, "go"))).count() == 0


def test_text_ids_read_as_numbers_or_null(spark):
    issues = raw(spark, "issues", [(1, 10, None, None, 0, None, T(2015, 1, 1), "2a"),
                                   (2, 10, None, None, 0, None, T(2015, 1, 1), "12")])
    rows = sorted((r.issue_id, r.issue_number) for r in cleaning.clean_table(issues, "issues").collect())
    assert rows == [(1, None), (2, 12)]


def test_requests_per_hour_uses_utc_stamp(spark):
    log = spark.createDataFrame([("1.1.1.1 - 7 [01/May/2019:01:59:59 +0000] x",),
                                 ("1.1.1.1 - 7 [01/May/2019:01:00:00 +0000] x",),
                                 ("1.1.1.1 - 7 [not a time] x",)], "line string")
    rows = weblog.requests_per_hour(log).collect()
    assert [(r.hour_start, r.num_requests) for r in rows] == [(T(2019, 5, 1, 1), 2)]


def test_profile_in_several_passes_equals_one_pass(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (1, None, float("nan")), (None, " ", 3.0)], "i long, s string, d double")
    one = [tuple(r) for r in profile_columns(df).collect()]
    several = [tuple(r) for r in profile_columns(df, columns_per_pass=1).collect()]
    assert one == several and [r[0] for r in one] == ["i", "s", "d"]


def answer(pid, parent, created, last="2020-01-01T00:00:00.000"):
    return (pid, 2, parent, None, created, 1, None, "b", 9, None, None, None, last, None, None, None, 0, None,
            None, None)


def test_first_answer_is_the_earliest_and_orphans_are_ignored(spark):
    posts = raw(spark, "posts", [
        post(1, 1, "2015-01-01T23:00:00.000", "<go>", answers=2),
        answer(10, 1, "2015-01-05T10:00:00.000"),
        answer(11, 1, "2015-01-02T00:30:00.000"),
        answer(12, 99, "2015-01-01T23:30:00.000"),
        post(2, 1, "2015-03-01T10:00:00.000", "<go><go>", answers=0),
    ])
    row = questions.time_to_first_answer(posts, langs(spark, "go")).collect()[0]
    assert (row.num_questions, row.num_answered, row.avg_days_to_first_answer) == (2, 1, 1.0)


def test_accepted_answer_must_be_present(spark):
    accepted = post(1, 1, "2015-01-01T10:00:00.000", "<go>", answers=1)
    missing = post(2, 1, "2015-01-01T10:00:00.000", "<go>", answers=1)
    rows = [accepted[:3] + (10,) + accepted[4:], missing[:3] + (77,) + missing[4:],
            answer(10, 1, "2015-01-02T10:00:00.000")]
    row = questions.accepted_answer_rate(raw(spark, "posts", rows), langs(spark, "go")).collect()[0]
    assert (row.num_questions, row.num_accepted, row.accepted_rate) == (2, 1, 0.5)


def test_merge_rate_counts_each_opened_pull_request_once_per_year(spark):
    history = cleaned_df(spark, "pull_request_history", [
        (1, 7, "opened", 5, 2015), (2, 7, "opened", 5, 2015), (3, 7, "merged", 6, 2016),
        (4, 8, "opened", 5, 2015), (5, 9, "merged", 5, 2015)])
    prs = cleaned_df(spark, "pull_requests", [(7, 11, 10, 1, 2, 1), (8, 11, 10, 1, 2, 2), (9, 11, 10, 1, 2, 3)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    row = repositories.pull_request_merge_rate(history, prs, projects, langs(spark, "go")).collect()[0]
    assert (row.year, row.num_opened, row.num_merged, row.merge_rate) == (2015, 2, 1, 0.5)


def test_retention_counts_next_year_in_the_same_language(spark):
    commits = cleaned_df(spark, "commits", [(1, 5, 5, 10, 2015), (2, 5, 5, 10, 2016), (3, 6, 6, 10, 2015),
                                            (4, 6, 6, 11, 2016)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014), (11, 1, "c", 2014)])
    empty_h = cleaned_df(spark, "pull_request_history", [])
    prs = cleaned_df(spark, "pull_requests", [])
    rows = {(r.year, r.language): (r.num_users, r.num_retained)
            for r in repositories.contributor_retention(commits, empty_h, prs, projects,
                                                        langs(spark, "go", "c")).collect()}
    assert rows == {(2015, "go"): (2, 1), (2016, "go"): (1, 0), (2016, "c"): (1, 0)}


def test_retention_of_the_last_year_is_unknown(spark):
    commits = cleaned_df(spark, "commits", [(1, 5, 5, 10, 2018), (2, 5, 5, 10, 2019)])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    none = [cleaned_df(spark, t, []) for t in ("pull_request_history", "pull_requests")]
    rows = {r.year: (r.num_users, r.num_retained, r.retention_rate)
            for r in repositories.contributor_retention(commits, *none, projects, langs(spark, "go")).collect()}
    assert rows == {2018: (1, 1, 1.0), 2019: (1, None, None)}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_request_hours_ignore_local_clock_changes(spark, zone):
    stamps = ["03/Nov/2019:05:10:00", "03/Nov/2019:06:10:00", "10/Mar/2019:02:30:00", "10/Mar/2019:07:30:00"]
    lines = spark.createDataFrame([(i, f'1.2.3.4 - 7 [{s} +0000] "GET / HTTP/1.1" 200 5') for i, s in enumerate(stamps)],
                                  "i long, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r.t for r in lines.orderBy("i").select(log_request_time("line").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2019-11-03 05:10:00", "2019-11-03 06:10:00", "2019-03-10 02:30:00", "2019-03-10 07:30:00"]


def test_fork_commits_use_the_raw_fork_flag(spark):
    projects = raw(spark, "projects", [(10, "u", 1, "n", None, "Go", T(2014, 1, 1), None, 0, None),
                                       (11, "u", 1, "n", None, "go", T(2014, 1, 1), 10, 0, None)])
    commits = cleaned_df(spark, "commits", [(1, 5, 5, 10, 2015), (2, 5, 5, 11, 2015), (3, 5, 5, 11, 2015)])
    row = repositories.fork_activity_by_language(commits, projects, langs(spark, "go")).collect()[0]
    assert (row.num_commits, row.fork_commits) == (3, 2) and row.fork_share == pytest.approx(2 / 3)


def test_shares_divide_by_all_languages(spark):
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014), (11, 1, "cobol", 2014)])
    commits = cleaned_df(spark, "commits", [(1, 5, 5, 10, 2015), (2, 6, 6, 11, 2015), (3, 6, 6, 11, 2015),
                                            (4, 7, 7, 99, 2015)])
    tables = {"projects": projects, "commits": commits,
              "pull_request_history": cleaned_df(spark, "pull_request_history", []),
              "pull_requests": cleaned_df(spark, "pull_requests", [])}
    posts = raw(spark, "posts", [post(1, 1, "2015-01-01T10:00:00.000", "<go>", answers=1),
                                 post(2, 1, "2015-01-01T10:00:00.000", "<java>", answers=1)])
    row = repositories.language_share_of_activity(tables, posts, langs(spark, "go")).collect()[0]
    assert (row.commit_share, row.contributor_share, row.question_share) == (1 / 3, 1 / 2, 1 / 2)


def test_issue_close_time_uses_the_first_close_in_range(spark):
    issues = raw(spark, "issues", [(1, 10, None, None, 0, None, T(2015, 1, 1, 23), "1"),
                                   (2, 10, None, None, 0, None, T(2015, 6, 1), "2")])
    events = raw(spark, "issue_events", [("100", 1, 5, "closed", None, T(2015, 1, 3)),
                                         ("101", 1, 5, "closed", None, T(2015, 1, 2, 0, 30)),
                                         ("102", 2, 5, "closed", None, T(2020, 1, 1))])
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014)])
    row = repositories.issue_close_time(issues, events, projects, langs(spark, "go"), (2007, 2019)).collect()[0]
    assert (row.num_issues, row.num_closed, row.avg_days_to_close) == (2, 1, 1.0)


def test_rank_changes(spark):
    per_year = spark.createDataFrame([(2015, "go", 5), (2015, "c", 9), (2016, "go", 8), (2016, "c", 3),
                                      (2016, "rust", 1)], "year int, language string, num_projects long")
    rows = {(r.year, r.language): (r["rank"], r.previous_rank, r.rank_change)
            for r in repositories.language_rank_changes(per_year).collect()}
    assert rows[(2016, "go")] == (1, 2, 1) and rows[(2016, "c")] == (2, 1, -1)
    assert rows[(2016, "rust")] == (3, None, None) and rows[(2015, "c")] == (1, None, None)


def test_core_contributors_make_half_of_the_commits(spark):
    def core(*commits_per_author):
        authors = [a for a, n in enumerate(commits_per_author, 1) for _ in range(n)]
        commits = cleaned_df(spark, "commits", [(i, a, a, 10, 2015) for i, a in enumerate(authors)])
        row = communities.core_contributors(commits, cleaned_df(spark, "projects", [(10, 1, "go", 2014)]), langs(spark, "go")).collect()[0]
        return row.num_commits, row.num_authors, row.num_core_authors

    assert core(3, 3) == (6, 2, 1)
    assert core(5, 1, 1, 1) == (8, 4, 1)
    assert core(2, 2, 2, 2, 2) == (10, 5, 3)
    assert core(3, 2, 2, 2) == (9, 4, 2)


def test_newcomers_are_new_to_the_language_and_unknown_in_the_first_year(spark):
    users = spark.createDataFrame([(2007, "go", 1), (2009, "go", 1), (2009, "go", 2), (2009, "go", 2), (2010, "c", 1)],
                                  "year int, language string, user_id long")
    rows = {(r.year, r.language): (r.num_users, r.num_newcomers, r.newcomer_share)
            for r in communities.newcomer_share(users).collect()}
    assert rows == {(2007, "go"): (1, None, None), (2009, "go"): (2, 1, 0.5), (2010, "c"): (1, 1, 1.0)}


def test_shared_contributors_per_pair(spark):
    users = spark.createDataFrame([(2010, "c", 1), (2015, "go", 1), (2015, "c", 2), (2015, "go", 3), (2016, "r", 1)],
                                  "year int, language string, user_id long")
    rows = {(r.language_a, r.language_b): (r.num_shared, r.overlap) for r in communities.shared_contributors(users).collect()}
    assert rows == {("c", "go"): (1, 1 / 3), ("c", "r"): (1, 0.5), ("go", "r"): (1, 0.5)}


def test_project_lifetime_counts_imported_history_as_negative(spark):
    projects = cleaned_df(spark, "projects", [(10, 1, "go", 2014), (11, 1, "go", 2014), (12, 1, "go", 2014)])
    commits = cleaned_df(spark, "commits", [(1, 5, 5, 10, 2012), (2, 5, 5, 11, 2015), (3, 5, 5, 11, 2017)])
    rows = communities.project_lifetime(commits, projects, langs(spark, "go")).collect()
    assert [tuple(r) for r in rows] == [(2014, "go", 2, 0.5)]


def _raw(spark, table, rows):
    """Raw rows of a table from dictionaries; columns that a row leaves out are null."""
    schema = spark.createDataFrame([], RAW_SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def _at(text):
    return datetime.fromisoformat(text)


def test_backlog_follows_closing_and_reopening(spark):
    projects = spark.createDataFrame([(1, "velo")], "project_id long, language string")
    languages = projects.select("language")
    issues = _raw(spark, "issues", [{"id": i, "repo_id": 1, "issue_id": str(i), "created_at": _at("2016-05-01")} for i in range(4)])
    event = lambda i, action, time: {"event_id": f"{i}{time}{action}", "issue_id": i, "action": action, "created_at": _at(time)}
    events = _raw(spark, "issue_events", [
        event(1, "closed", "2017-02-01"), event(1, "reopened", "2019-01-01"),
        event(2, "reopened", "2018-03-01T10:00:00"), event(2, "closed", "2018-03-01T10:00:00"),
        event(3, "closed", "2016-06-01"), event(3, "reopened", "2016-07-01"), event(3, "closed", "2016-08-01"),
        event(3, "closed", "2016-08-01"), event(0, "labeled", "2016-06-01")])
    got = {r.year: r.num_open_issues for r in repositories.open_issue_backlog(issues, events, projects, languages).collect()}
    assert got == {2016: 3, 2017: 2, 2018: 1, 2019: 2}


def test_networks_link_people_through_shared_projects_of_one_language(spark):
    projects = spark.createDataFrame([(i, "velo") for i in range(1, 8)] + [(20, "opal")], "project_id long, language string")
    # A chain of people through projects 1 to 5, two people apart from it, and a project of another language that links nobody.
    pairs = [(u, p) for u in range(1, 5) for p in (u, u + 1)] + [(8, 6), (9, 7), (8, 20), (9, 20), (8, 6), (5, 99)]
    active = spark.createDataFrame(pairs, "user_id long, project_id long")
    got = {r.language: tuple(r)[1:] for r in communities.contributor_networks(active, projects, projects.select("language").distinct()).collect()}
    assert got == {"velo": (6, 3, 4, 2), "opal": (2, 1, 2, 0)}
