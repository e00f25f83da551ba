"""Yearly per-language metrics of the code-hosting dump, and related activity reports.

All inputs are cleaned tables (see :mod:`langpulse.operators.cleaning`).
Measures are keyed by the year of the activity; a project's own year is used
only for counting new projects. Each metric joins to the listed projects on
``project_id`` after reducing its facts as far as the metric allows, because
the fact tables are orders of magnitude larger than the result and a handful
of projects and bots carry a large share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse import DEFAULT_YEARS
from langpulse.functions.columns import calendar_year, date_boundaries
from langpulse.operators import cleaning
from langpulse.operators.cleaning import with_cleaned_sql
from langpulse.plans.languages import listed_projects
from langpulse.plans.questions import QA_PANEL_CTE, qa_metric, so_totals_per_year

METRIC_COLUMNS = (
    ("num_projects", "num_projects"),
    ("num_commits", "num_commits"),
    ("num_users", "num_users"),
    ("num_pull_requests", "num_pull_req"),
    ("num_pending_issues", "num_pending_issues"),
)
"""Each single-metric report and the panel column that holds it."""

METRIC_TABLES = ("projects", "commits", "pull_requests", "pull_request_history", "issues", "issue_events")
"""The cleaned tables that the metrics are made from."""

PANEL_SCHEMA = "year int, language string, " + ", ".join(f"{column} bigint" for _, column in METRIC_COLUMNS)

KEYS = ["year", "language"]


def num_projects(projects: DataFrame, languages: DataFrame) -> DataFrame:
    """New cleaned projects per creation year and listed language; not cumulative."""
    listed = projects.join(F.broadcast(languages.select("language")), "language", "left_semi")
    return listed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("num_projects"))


def num_commits(commits: DataFrame, projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Commit rows per commit year and the language of the commit's project.

    Commits are first counted per ``(year, project_id)``; that partial count is
    what crosses the join, which also removes the skew of very busy projects.
    """
    per_project = commits.groupBy("year", "project_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_project.join(listed_projects(projects, languages), "project_id")
    return joined.groupBy(*KEYS).agg(F.sum("n").alias("num_commits"))


def opened_events(history: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Opening events of known pull requests as ``(year, user_id, project_id)``, one row per event."""
    opened = history.where(F.col("action") == "opened").select("year", "pr_id", F.col("actor_id").alias("user_id"))
    return opened.join(pull_requests.select("pr_id", "project_id"), "pr_id").drop("pr_id")


def activity(commits: DataFrame, history: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Distinct ``(year, user_id, project_id)`` of commit authors and pull-request openers.

    Each side is de-duplicated before the union so the union and its final
    de-duplication handle one row per person, project and year.
    """
    authors = commits.select("year", F.col("author_id").alias("user_id"), "project_id").distinct()
    openers = opened_events(history, pull_requests).distinct()
    return authors.unionByName(openers).distinct()


def num_users(commits: DataFrame, history: DataFrame, pull_requests: DataFrame,
              projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct commit authors and pull-request openers per activity year and listed language.

    The activity is de-duplicated before it meets the projects, so a busy
    project reaches the join as one row per person and year; a project that
    still dominates a join partition is split by adaptive skew-join handling.
    """
    joined = activity(commits, history, pull_requests).join(listed_projects(projects, languages), "project_id")
    return joined.groupBy(*KEYS).agg(F.count_distinct("user_id").alias("num_users"))


def num_pull_requests(history: DataFrame, pull_requests: DataFrame,
                      projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Opening events per event year and the language of the base project; events count by row.

    Events are counted per ``(year, pr_id)`` before joining the pull requests,
    and per ``(year, project_id)`` before joining the projects.
    """
    opened = history.where(F.col("action") == "opened").groupBy("year", "pr_id").agg(F.count(F.lit(1)).alias("n"))
    per_project = (opened.join(pull_requests.select("pr_id", "project_id"), "pr_id")
                   .groupBy("year", "project_id").agg(F.sum("n").alias("n")))
    joined = per_project.join(listed_projects(projects, languages), "project_id")
    return joined.groupBy(*KEYS).agg(F.sum("n").alias("num_pull_requests"))


def num_pending_issues(issues: DataFrame, events: DataFrame, projects: DataFrame,
                       languages: DataFrame) -> DataFrame:
    """Distinct issues with no cleaned ``closed`` event, per issue creation year and listed language.

    The cleaned tables already hold only the configured year range, so a close
    outside it does not count. Closed issue ids are de-duplicated before the
    anti join. An issue belongs to one project, so issues are counted per project
    before the join, and a project with most of all issues brings one row a year.
    """
    closed = events.where(F.col("action") == "closed").select("issue_id").distinct()
    pending = (issues.select("issue_id", "project_id", "year").join(closed, "issue_id", "left_anti")
               .groupBy("year", "project_id").agg(F.count_distinct("issue_id").alias("n")))
    joined = pending.join(listed_projects(projects, languages), "project_id")
    return joined.groupBy(*KEYS).agg(F.sum("n").alias("num_pending_issues"))


def merge_metrics(frames: list[DataFrame], keys: list[str] = KEYS) -> DataFrame:
    """Outer-merge metric tables that share ``keys``; a measure missing for a key stays null.

    Instead of a chain of full outer joins (one shuffle each), the tables are
    stacked and grouped once: each key holds at most one value per measure.
    """
    measures = [c for f in frames for c in f.columns if c not in keys]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def repository_panel(metrics: dict[str, DataFrame]) -> DataFrame:
    """The yearly per-language panel from the five single-metric tables."""
    frames = [metrics[name].withColumnRenamed(name, column) for name, column in METRIC_COLUMNS]
    panel = merge_metrics(frames)
    return panel.select("year", "language", *[column for _, column in METRIC_COLUMNS])


def panel_changes(old: DataFrame, new: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Every figure that differs between two panels: the keys, ``measure``, ``old_value`` and ``new_value``.

    A figure that only one panel has is a change from or to null. Both panels are turned
    into one row a figure and grouped once, so rows that only one has need no outer join.
    """
    measures = [c for c in new.columns if c not in keys]
    figures = lambda panel, column: panel.unpivot(keys, measures, "measure", column)
    both = figures(old, "old_value").unionByName(figures(new, "new_value"), allowMissingColumns=True)
    values = both.groupBy(*keys, "measure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def all_metrics(tables: dict[str, DataFrame], languages: DataFrame) -> dict[str, DataFrame]:
    """The five single-metric tables from cleaned tables keyed by table name."""
    p = tables["projects"]
    return {
        "num_projects": num_projects(p, languages),
        "num_commits": num_commits(tables["commits"], p, languages),
        "num_users": num_users(tables["commits"], tables["pull_request_history"], tables["pull_requests"],
                               p, languages),
        "num_pull_requests": num_pull_requests(tables["pull_request_history"], tables["pull_requests"], p, languages),
        "num_pending_issues": num_pending_issues(tables["issues"], tables["issue_events"], p, languages),
    }


def activity_counts(commits: DataFrame, history: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Commits and pull-request openings per year, project and person: ``num_commits`` and ``num_openings``.

    Far smaller than the commits, and enough for all metrics of commits, contributors and openings.
    """
    key = ["year", "project_id", "user_id"]
    authored = commits.groupBy("year", "project_id", F.col("author_id").alias("user_id")).agg(F.count(F.lit(1)).alias("num_commits"))
    opened = opened_events(history, pull_requests).groupBy(*key).agg(F.count(F.lit(1)).alias("num_openings"))
    both = authored.unionByName(opened, allowMissingColumns=True).groupBy(*key)
    return both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("num_commits", "num_openings")))


def activity_metrics(activity: DataFrame, projects: DataFrame, languages: DataFrame) -> dict[str, DataFrame]:
    """The three metrics that :func:`activity_counts` holds all facts for."""
    listed = listed_projects(projects, languages)

    def total(count: str, name: str) -> DataFrame:
        per_project = activity.where(F.col(count) > 0).groupBy("year", "project_id").agg(F.sum(count).alias("n"))
        return per_project.join(listed, "project_id").groupBy(*KEYS).agg(F.sum("n").alias(name))

    people = activity.select("year", "project_id", "user_id").join(listed, "project_id")
    return {
        "num_commits": total("num_commits", "num_commits"),
        "num_users": people.groupBy(*KEYS).agg(F.count_distinct("user_id").alias("num_users")),
        "num_pull_requests": total("num_openings", "num_pull_requests"),
    }


def active_users_per_year(commits: DataFrame, history: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """Distinct active users per year over all languages, with authors and openers apart.

    Tagging each person-year with the roles it played turns the three distinct
    counts into one aggregation over distinct ``(year, user_id)`` rows.
    """
    authors = commits.select("year", F.col("author_id").alias("user_id"), F.lit(1).alias("a"), F.lit(0).alias("o"))
    openers = opened_events(history, pull_requests).select("year", "user_id", F.lit(0).alias("a"), F.lit(1).alias("o"))
    roles = authors.unionByName(openers).groupBy("year", "user_id").agg(F.max("a").alias("a"), F.max("o").alias("o"))
    return roles.groupBy("year").agg(
        F.count(F.lit(1)).alias("num_users"),
        F.sum("a").cast("bigint").alias("num_authors"),
        F.sum("o").cast("bigint").alias("num_openers"),
    )


def project_commits_per_year(commits: DataFrame) -> DataFrame:
    """Commit rows and distinct authors per project and year; orphan projects included."""
    return commits.groupBy("project_id", "year").agg(
        F.count(F.lit(1)).alias("num_commits"), F.count_distinct("author_id").alias("num_authors"))


def top_projects_by_commits(commits: DataFrame, projects: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` known projects with the most commit rows, ranked 1..k, ties by project id.

    Commits are counted per project before the join; the ranking is a global
    top-``k``, which Spark runs as a bounded heap per partition.
    """
    per_project = commits.groupBy("project_id").agg(F.count(F.lit(1)).alias("num_commits"))
    known = per_project.join(projects.select("project_id", "language"), "project_id")
    top = known.orderBy(F.desc("num_commits"), F.asc("project_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("num_commits"), F.asc("project_id")))
    return top.select(rank.cast("int").alias("rank"), "project_id", "language", "num_commits")


def pull_request_actions(history: DataFrame) -> DataFrame:
    """Pull-request events and distinct pull requests per event year and action."""
    return history.groupBy("year", "action").agg(
        F.count(F.lit(1)).alias("num_events"), F.count_distinct("pr_id").alias("num_pull_requests"))


def commit_year_histogram(raw_commits: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Raw commit rows per calendar year, null year included, flagged by the clock-error range."""
    lo, hi = years
    per_year = raw_commits.groupBy(F.year("created_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("num_commits"))
    return per_year.withColumn("in_range", F.col("year").between(lo, hi))


def approx_num_users(commits: DataFrame, history: DataFrame, pull_requests: DataFrame,
                     projects: DataFrame, languages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per activity year and listed language, from mergeable HLL sketches.

    Users are summarised into one sketch per ``(year, project_id)`` on the map
    side, so no per-user row crosses a shuffle; the sketches of a language's
    projects are then unioned. A sketch stays an exact list while small and
    grows to at most ``2**lg_config_k`` bytes.
    """
    authors = commits.select("year", F.col("author_id").alias("user_id"), "project_id")
    acts = authors.unionByName(opened_events(history, pull_requests))
    sketches = acts.groupBy("year", "project_id").agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    joined = sketches.join(listed_projects(projects, languages), "project_id")
    merged = joined.groupBy(*KEYS).agg(F.hll_union_agg("sk", True).alias("sk"))
    return merged.select(*KEYS, F.hll_sketch_estimate("sk").alias("num_users_est"))




def language_users(commits: DataFrame, history: DataFrame, pull_requests: DataFrame,
                   projects: DataFrame, languages: DataFrame) -> DataFrame:
    """``(year, language, user_id)`` of commit authors and pull-request openers in listed languages.

    Rows may repeat when a person is active in several projects of one
    language; callers aggregate them.
    """
    joined = activity(commits, history, pull_requests).join(listed_projects(projects, languages), "project_id")
    return joined.select("year", "language", "user_id")


def contributor_retention(commits: DataFrame, history: DataFrame, pull_requests: DataFrame,
                          projects: DataFrame, languages: DataFrame,
                          last_year: int = DEFAULT_YEARS[1]) -> DataFrame:
    """Per activity year and listed language: contributors, and those active in the same language next year.

    From ``last_year`` on, the next year's commits are not in the data, so who stays is unknown (null).

    Each contributor-year row also stands in for the year before it as a
    "next year" marker; one aggregation over ``(year, language, user_id)`` then
    tells, for every contributor, whether they were present and whether they
    returned. This replaces a self join with a single shuffle, and map-side
    combining keeps busy contributors to one row per key and task.
    """
    users = language_users(commits, history, pull_requests, projects, languages)
    marks = users.select(*KEYS, "user_id", F.lit(1).alias("present"), F.lit(0).alias("returned")).unionByName(
        users.select((F.col("year") - 1).alias("year"), "language", "user_id",
                     F.lit(0).alias("present"), F.lit(1).alias("returned")))
    per_user = marks.groupBy(*KEYS, "user_id").agg(F.max("present").alias("present"),
                                                   F.max("returned").alias("returned"))
    present = per_user.where(F.col("present") == 1)
    return present.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_users"),
        F.sum("returned").cast("bigint").alias("num_retained"),
        (F.sum("returned") / F.count(F.lit(1))).alias("retention_rate"),
    ).select(*KEYS, "num_users", *(F.when(F.col("year") < last_year, F.col(c)).alias(c)
                                   for c in ("num_retained", "retention_rate")))


def language_rank_changes(per_year: DataFrame) -> DataFrame:
    """Rank of each language by new projects within its year, and the change from the year before.

    Ranks run 1..n within a year (ties by language); ``rank_change`` is last
    year's rank minus this year's (positive means it rose), null when the
    language had no row the year before. Each window partition holds at most
    the listed languages of one year, or the years of one language.
    """
    ranked = per_year.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("num_projects"), F.asc("language"))).cast("int"))
    prev = ranked.select((F.col("year") + 1).alias("year"), "language", F.col("rank").alias("previous_rank"))
    joined = ranked.join(prev, ["year", "language"], "left")
    return joined.select("year", "language", "num_projects", "rank", "previous_rank",
                         (F.col("previous_rank") - F.col("rank")).alias("rank_change"))



def fork_activity_by_language(commits: DataFrame, raw_projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Commits per commit year and listed language, split between forks and original projects.

    A project is a fork when its raw ``forked_from`` is set. Projects are
    cleaned by the usual rules with the fork flag carried along; commits are
    counted per ``(year, project_id)`` before the join.
    """
    spec = cleaning.cleaning_specs()["projects"]
    flagged = raw_projects.where(cleaning.keep_condition(spec)).select(
        F.col("id").alias("project_id"), F.lower("language").alias("language"),
        F.col("forked_from").isNotNull().alias("is_fork"))
    listed = flagged.join(F.broadcast(languages.select("language")), "language", "left_semi")
    per_project = commits.groupBy("year", "project_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_project.join(listed, "project_id")
    return joined.groupBy(*KEYS).agg(
        F.sum("n").cast("bigint").alias("num_commits"),
        F.sum(F.when(F.col("is_fork"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("fork_commits"),
    ).withColumn("fork_share", F.col("fork_commits") / F.col("num_commits"))



def language_share_of_activity(tables: dict[str, DataFrame], raw_posts: DataFrame,
                               languages: DataFrame) -> DataFrame:
    """Each listed language's share of its year's commits, contributors and questions.

    Denominators cover every language: commits and contributors of all known
    projects in the year, and all question rows with a readable creation date.
    Numerators are the panel measures (commits, contributors, questions); a
    share is null where the language has no such activity that year.
    """
    commits, projects = tables["commits"], tables["projects"]
    known = projects.select("project_id").distinct()
    commit_totals = (commits.groupBy("year", "project_id").agg(F.count(F.lit(1)).alias("n"))
                     .join(known, "project_id", "left_semi").groupBy("year").agg(F.sum("n").alias("all_commits")))
    user_totals = (activity(commits, tables["pull_request_history"], tables["pull_requests"])
                   .join(known, "project_id", "left_semi")
                   .groupBy("year").agg(F.count_distinct("user_id").alias("all_users")))
    question_totals = so_totals_per_year(raw_posts).select("year", F.col("num_questions").alias("all_questions"))
    per_language = merge_metrics([
        num_commits(commits, projects, languages),
        num_users(commits, tables["pull_request_history"], tables["pull_requests"], projects, languages),
        qa_metric(cleaning.clean_posts(raw_posts, languages), "so_num_questions"),
    ])
    totals = merge_metrics([commit_totals, user_totals, question_totals], ["year"])
    joined = per_language.join(totals, "year", "left")
    return joined.select(
        *KEYS,
        (F.col("num_commits") / F.col("all_commits")).alias("commit_share"),
        (F.col("num_users") / F.col("all_users")).alias("contributor_share"),
        (F.col("so_num_questions") / F.col("all_questions")).alias("question_share"),
    )



def pull_request_merge_rate(history: DataFrame, pull_requests: DataFrame, projects: DataFrame,
                            languages: DataFrame) -> DataFrame:
    """Per opening year and base-project language: pull requests opened, those ever merged, and the share.

    A pull request counts once per year in which it was opened; it is merged
    when any cleaned history row of it has action ``merged``. Merged ids are
    de-duplicated before the join, so each opened pull request meets one row.
    """
    opened = history.where(F.col("action") == "opened").select("year", "pr_id").distinct()
    merged = history.where(F.col("action") == "merged").select("pr_id", F.lit(1).alias("m")).distinct()
    flagged = opened.join(merged, "pr_id", "left").join(pull_requests.select("pr_id", "project_id"), "pr_id")
    joined = flagged.join(listed_projects(projects, languages), "project_id")
    return joined.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_opened"),
        F.count("m").alias("num_merged"),
        (F.count("m") / F.count(F.lit(1))).alias("merge_rate"),
    )


def issue_close_time(raw_issues: DataFrame, raw_events: DataFrame, projects: DataFrame, languages: DataFrame,
                     years: tuple[int, int]) -> DataFrame:
    """Per issue creation year and listed language: issues, closed issues, mean calendar days to the first close.

    Issues and events are cleaned by the usual rules but keep their
    timestamps; events are reduced to the first close per issue before the
    join, so an issue closed many times reaches it as one row.
    """
    issue_spec = cleaning.cleaning_specs()["issues"]
    event_spec = cleaning.cleaning_specs()["issue_events"]
    issues = raw_issues.where(cleaning.keep_condition(issue_spec, years)).select(
        F.col("id").alias("issue_id"), F.col("repo_id").alias("project_id"), "created_at")
    first_close = (raw_events.where(cleaning.keep_condition(event_spec, years) & (F.col("action") == "closed"))
                   .groupBy("issue_id").agg(F.min("created_at").alias("closed_at")))
    joined = (issues.join(first_close, "issue_id", "left").join(listed_projects(projects, languages), "project_id")
              .withColumn("year", F.year("created_at").cast("int")))
    days = date_boundaries("created_at", "closed_at")
    return joined.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_issues"),
        F.count("closed_at").alias("num_closed"),
        F.avg(days).alias("avg_days_to_close"),
    )


def open_issue_backlog(raw_issues: DataFrame, raw_events: DataFrame, projects: DataFrame, languages: DataFrame,
                       years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Issues of each listed language that are open at the end of each year, whenever created.

    The latest ``closed`` or ``reopened`` event up to then decides; at the same moment, closed wins.
    Per issue, the years that end with a closing and those that end with a reopening are the bits
    of two numbers. Up to any year, the larger number has the latest event. Issues with equal
    numbers are then counted together, so that only counts are spread over the years.
    """
    first, last = years
    specs = cleaning.cleaning_specs()
    issues = raw_issues.where(cleaning.keep_condition(specs["issues"], years)).select(
        F.col("id").alias("issue_id"), F.col("repo_id").alias("project_id"), calendar_year("created_at").alias("since")).distinct()
    is_closing = F.col("action") == "closed"
    yearly = (raw_events.where(cleaning.keep_condition(specs["issue_events"], years) & F.col("action").isin("closed", "reopened"))
              .groupBy("issue_id", calendar_year("created_at").alias("year"))
              .agg(F.max(F.struct("created_at", is_closing.alias("closed"))).alias("latest")))
    bit = F.call_function("shiftleft", F.lit(1), F.col("year") - first)
    ends = yearly.groupBy("issue_id").agg(F.sum(F.when(F.col("latest.closed"), bit)).alias("closed"),
                                          F.sum(F.when(~F.col("latest.closed"), bit)).alias("reopened"))
    none = F.lit(0).cast("long")
    history = ["since", "closed", "reopened"]
    alike = (issues.join(ends, "issue_id", "left")
             .groupBy("project_id", "since", F.coalesce("closed", none).alias("closed"), F.coalesce("reopened", none).alias("reopened"))
             .agg(F.count(F.lit(1)).alias("n"))
             .join(listed_projects(projects, languages), "project_id").groupBy("language", *history).agg(F.sum("n").alias("n")))
    until = F.call_function("shiftleft", F.lit(2), F.col("year") - first) - 1
    by_year = alike.select("*", F.explode(F.sequence("since", F.lit(last))).alias("year"))
    still_open = by_year.where(F.col("closed").bitwiseAND(until) <= F.col("reopened").bitwiseAND(until))
    return still_open.groupBy(*KEYS).agg(F.sum("n").alias("num_open_issues"))


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

ACTIVITY_CTE = """
acts AS (
  SELECT year, author_id AS user_id, project_id FROM cl_commits
  UNION
  SELECT h.year, h.actor_id, r.project_id FROM cl_pull_request_history h
  JOIN cl_pull_requests r USING (pr_id) WHERE h.action = 'opened')"""

METRIC_CTES = (
    ACTIVITY_CTE,
    """m1 AS (SELECT year, language, count(*) AS v FROM cl_projects
       WHERE language IN (SELECT language FROM top_langs) GROUP BY 1, 2)""",
    """m2 AS (SELECT c.year, p.language, count(*) AS v FROM cl_commits c JOIN listed_projects p USING (project_id)
       GROUP BY 1, 2)""",
    """m3 AS (SELECT a.year, p.language, count(DISTINCT a.user_id) AS v FROM acts a
       JOIN listed_projects p USING (project_id) GROUP BY 1, 2)""",
    """m4 AS (SELECT h.year, p.language, count(*) AS v FROM cl_pull_request_history h
       JOIN cl_pull_requests r USING (pr_id) JOIN listed_projects p ON p.project_id = r.project_id
       WHERE h.action = 'opened' GROUP BY 1, 2)""",
    """m5 AS (SELECT i.year, p.language, count(DISTINCT i.issue_id) AS v FROM cl_issues i
       JOIN listed_projects p USING (project_id)
       WHERE i.issue_id NOT IN (SELECT issue_id FROM cl_issue_events WHERE action = 'closed') GROUP BY 1, 2)""",
)

NUM_PROJECTS_SQL = with_cleaned_sql("SELECT year, language, v AS num_projects FROM m1", *METRIC_CTES)
NUM_COMMITS_SQL = with_cleaned_sql("SELECT year, language, v AS num_commits FROM m2", *METRIC_CTES)
NUM_USERS_SQL = with_cleaned_sql("SELECT year, language, v AS num_users FROM m3", *METRIC_CTES)
NUM_PULL_REQUESTS_SQL = with_cleaned_sql("SELECT year, language, v AS num_pull_requests FROM m4", *METRIC_CTES)
NUM_PENDING_ISSUES_SQL = with_cleaned_sql("SELECT year, language, v AS num_pending_issues FROM m5", *METRIC_CTES)

REPOSITORY_METRICS_SQL = with_cleaned_sql("""
SELECT k.year, k.language, m1.v AS num_projects, m2.v AS num_commits, m3.v AS num_users,
       m4.v AS num_pull_req, m5.v AS num_pending_issues
FROM k LEFT JOIN m1 USING (year, language) LEFT JOIN m2 USING (year, language)
LEFT JOIN m3 USING (year, language) LEFT JOIN m4 USING (year, language) LEFT JOIN m5 USING (year, language)""",
    *METRIC_CTES,
    """k AS (SELECT year, language FROM m1 UNION SELECT year, language FROM m2 UNION SELECT year, language FROM m3
      UNION SELECT year, language FROM m4 UNION SELECT year, language FROM m5)""")

ACTIVE_USERS_PER_YEAR_SQL = with_cleaned_sql("""
SELECT year, count(DISTINCT user_id) AS num_users,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.year = u.year) AS num_authors,
       (SELECT count(DISTINCT user_id) FROM o WHERE o.year = u.year) AS num_openers
FROM u GROUP BY year""",
    "a AS (SELECT year, author_id AS user_id FROM cl_commits)",
    """o AS (SELECT h.year, h.actor_id AS user_id FROM cl_pull_request_history h JOIN cl_pull_requests r USING (pr_id)
      WHERE h.action = 'opened')""",
    "u AS (SELECT * FROM a UNION SELECT * FROM o)")

PROJECT_COMMITS_PER_YEAR_SQL = with_cleaned_sql("""
SELECT project_id, year, count(*) AS num_commits, count(DISTINCT author_id) AS num_authors
FROM cl_commits GROUP BY project_id, year""")

TOP_PROJECTS_BY_COMMITS_SQL = with_cleaned_sql("""
SELECT CAST(row_number() OVER (ORDER BY num_commits DESC, project_id) AS INT) AS rank, project_id, language,
       num_commits
FROM (SELECT c.project_id, p.language, count(*) AS num_commits FROM cl_commits c
      JOIN cl_projects p USING (project_id) GROUP BY c.project_id, p.language)
ORDER BY num_commits DESC, project_id LIMIT 100""")

PULL_REQUEST_ACTIONS_SQL = with_cleaned_sql("""
SELECT year, action, count(*) AS num_events, count(DISTINCT pr_id) AS num_pull_requests
FROM cl_pull_request_history GROUP BY year, action""")

COMMIT_YEAR_HISTOGRAM_SQL = """
SELECT CAST(year(created_at) AS INT) AS year, count(*) AS num_commits,
       CASE WHEN created_at IS NULL THEN NULL ELSE year(created_at) BETWEEN 2007 AND 2019 END AS in_range
FROM commits GROUP BY 1, 3"""

LANGUAGE_PANEL_SQL = with_cleaned_sql("""
SELECT year, language, r.num_projects, r.num_commits, r.num_users, r.num_pull_req, r.num_pending_issues,
       qa.so_num_questions, qa.so_num_answers, qa.so_num_users, qa.so_total_score, qa.so_unanswered_questions,
       qa.so_avg_response_time
FROM repo r FULL OUTER JOIN qa USING (year, language)""",
    *METRIC_CTES,
    """k AS (SELECT year, language FROM m1 UNION SELECT year, language FROM m2 UNION SELECT year, language FROM m3
      UNION SELECT year, language FROM m4 UNION SELECT year, language FROM m5)""",
    """repo AS (SELECT k.year, k.language, m1.v AS num_projects, m2.v AS num_commits, m3.v AS num_users,
       m4.v AS num_pull_req, m5.v AS num_pending_issues
FROM k LEFT JOIN m1 USING (year, language) LEFT JOIN m2 USING (year, language)
LEFT JOIN m3 USING (year, language) LEFT JOIN m4 USING (year, language) LEFT JOIN m5 USING (year, language))""",
    QA_PANEL_CTE)

CONTRIBUTOR_RETENTION_SQL = with_cleaned_sql("""
SELECT year, language, count(*) AS num_users,
       CASE WHEN year < 2019 THEN count(*) FILTER (
           WHERE EXISTS (SELECT 1 FROM lu n WHERE n.year = u.year + 1 AND n.language = u.language
                         AND n.user_id = u.user_id)) END AS num_retained,
       CASE WHEN year < 2019 THEN count(*) FILTER (
           WHERE EXISTS (SELECT 1 FROM lu n WHERE n.year = u.year + 1 AND n.language = u.language
                         AND n.user_id = u.user_id)) / count(*) END AS retention_rate
FROM lu u GROUP BY year, language""",
    ACTIVITY_CTE,
    """lu AS (SELECT DISTINCT a.year, p.language, a.user_id FROM acts a JOIN listed_projects p USING (project_id))""")

LANGUAGE_RANK_CHANGES_SQL = with_cleaned_sql("""
SELECT r.year, r.language, r.num_projects, r.rank, p.rank AS previous_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.year = r.year - 1 AND p.language = r.language""",
    *METRIC_CTES,
    """ranked AS (SELECT year, language, v AS num_projects,
       CAST(row_number() OVER (PARTITION BY year ORDER BY v DESC, language) AS INT) AS rank FROM m1)""")

FORK_ACTIVITY_BY_LANGUAGE_SQL = with_cleaned_sql("""
SELECT c.year, p.language, count(*) AS num_commits,
       count(*) FILTER (WHERE r.forked_from IS NOT NULL) AS fork_commits,
       count(*) FILTER (WHERE r.forked_from IS NOT NULL) / count(*) AS fork_share
FROM cl_commits c JOIN listed_projects p USING (project_id) JOIN projects r ON r.id = p.project_id
GROUP BY c.year, p.language""")

LANGUAGE_SHARE_OF_ACTIVITY_SQL = with_cleaned_sql("""
SELECT k.year, k.language, m2.v / ct.n AS commit_share, m3.v / ut.n AS contributor_share,
       q.so_num_questions / qt.n AS question_share
FROM (SELECT year, language FROM m2 UNION SELECT year, language FROM m3
      UNION SELECT year, language FROM qa WHERE so_num_questions IS NOT NULL) k
LEFT JOIN m2 USING (year, language) LEFT JOIN m3 USING (year, language)
LEFT JOIN (SELECT * FROM qa WHERE so_num_questions IS NOT NULL) q USING (year, language)
LEFT JOIN ct USING (year) LEFT JOIN ut USING (year) LEFT JOIN qt USING (year)""",
    *METRIC_CTES,
    QA_PANEL_CTE,
    """ct AS (SELECT year, count(*) AS n FROM cl_commits WHERE project_id IN (SELECT project_id FROM cl_projects)
       GROUP BY year)""",
    """ut AS (SELECT year, count(DISTINCT user_id) AS n FROM acts
       WHERE project_id IN (SELECT project_id FROM cl_projects) GROUP BY year)""",
    """qt AS (SELECT CAST(year(TRY_CAST(creation_date AS TIMESTAMP)) AS INT) AS year, count(*) AS n FROM posts
       WHERE post_type_id = 1 AND TRY_CAST(creation_date AS TIMESTAMP) IS NOT NULL GROUP BY 1)""")

PULL_REQUEST_MERGE_RATE_SQL = with_cleaned_sql("""
SELECT o.year, p.language, count(*) AS num_opened,
       count(*) FILTER (WHERE o.pr_id IN (SELECT pr_id FROM cl_pull_request_history WHERE action = 'merged'))
         AS num_merged,
       count(*) FILTER (WHERE o.pr_id IN (SELECT pr_id FROM cl_pull_request_history WHERE action = 'merged'))
         / count(*) AS merge_rate
FROM (SELECT DISTINCT year, pr_id FROM cl_pull_request_history WHERE action = 'opened') o
JOIN cl_pull_requests r USING (pr_id) JOIN listed_projects p ON p.project_id = r.project_id
GROUP BY o.year, p.language""")

ISSUE_CLOSE_TIME_SQL = with_cleaned_sql("""
SELECT CAST(year(i.created_at) AS INT) AS year, p.language, count(*) AS num_issues, count(f.closed_at) AS num_closed,
       avg(CAST(f.closed_at AS DATE) - CAST(i.created_at AS DATE)) AS avg_days_to_close
FROM issues i
LEFT JOIN (SELECT issue_id, min(created_at) AS closed_at FROM issue_events
           WHERE event_id IS NOT NULL AND issue_id IS NOT NULL AND action = 'closed' AND created_at IS NOT NULL
             AND year(created_at) BETWEEN 2007 AND 2019 GROUP BY issue_id) f ON f.issue_id = i.id
JOIN listed_projects p ON p.project_id = i.repo_id
WHERE i.id IS NOT NULL AND i.repo_id IS NOT NULL AND i.created_at IS NOT NULL AND i.issue_id IS NOT NULL
  AND year(i.created_at) BETWEEN 2007 AND 2019
GROUP BY 1, 2""")

OPEN_ISSUE_BACKLOG_SQL = with_cleaned_sql("""
SELECT CAST(y.year AS INT) AS year, p.language, count(DISTINCT i.issue_id) AS num_open_issues
FROM cl_issues i JOIN range(2007, 2020) y(year) ON y.year >= i.year JOIN listed_projects p USING (project_id)
WHERE coalesce((SELECT arg_max(e.action, (e.created_at, e.action = 'closed')) FROM changes e
                WHERE e.issue_id = i.issue_id AND year(e.created_at) <= y.year), 'reopened') = 'reopened'
GROUP BY 1, 2""",
    """changes AS (SELECT * FROM issue_events WHERE event_id IS NOT NULL AND issue_id IS NOT NULL
      AND action IN ('closed', 'reopened') AND year(created_at) BETWEEN 2007 AND 2019)""")
