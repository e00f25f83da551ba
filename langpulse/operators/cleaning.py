"""Cleaning raw dump tables into the cleaned zone.

Each repository table is cleaned by one declarative :class:`CleaningSpec`:
which columns must be non-null, which extra rules apply, how output columns
are derived and named. The same spec yields the kept rows and, for
data-quality review, the reason each removed row was removed. Cleaning never
removes duplicates and never shuffles: it is a scan, a filter and a projection,
which Spark fuses into one code-generated stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse import DEFAULT_YEARS
from langpulse.functions.columns import (
    any_null,
    as_long,
    as_timestamp,
    calendar_year,
    tag_items,
)

NULL_MARKER = "\\N"
"""The two characters a dump writes for a missing value."""

REASON_NULL, REASON_MARKER, REASON_YEAR = "null", "marker", "year"


@dataclass(frozen=True)
class CleaningSpec:
    """How one raw table becomes a cleaned table.

    ``required`` columns must be non-null; ``outputs`` maps each cleaned column
    to the expression that derives it; ``year_range`` applies the clock-error
    range to the calendar year of ``created_at``; ``language_rules`` drops empty
    languages and languages containing the null marker.
    """

    required: tuple[str, ...]
    outputs: dict[str, Column] = field(default_factory=dict)
    year_range: bool = False
    language_rules: bool = False


def _year() -> Column:
    return calendar_year("created_at")


def cleaning_specs() -> dict[str, CleaningSpec]:
    """The cleaning rules of the eight repository tables."""
    return {
        "users": CleaningSpec(
            required=("id", "created_at"),
            outputs={"user_id": F.col("id"), "year": _year()},
        ),
        "projects": CleaningSpec(
            required=("id", "owner_id", "language", "created_at"),
            outputs={
                "project_id": F.col("id"),
                "owner_id": F.col("owner_id"),
                "language": F.lower("language"),
                "year": _year(),
            },
            language_rules=True,
        ),
        "project_languages": CleaningSpec(
            required=("project_id", "language", "created_at"),
            outputs={"project_id": F.col("project_id"), "language": F.col("language"), "year": _year()},
        ),
        "commits": CleaningSpec(
            required=("id", "author_id", "committer_id", "project_id", "created_at"),
            outputs={
                "commit_id": F.col("id"),
                "author_id": F.col("author_id"),
                "committer_id": F.col("committer_id"),
                "project_id": F.col("project_id"),
                "year": _year(),
            },
            year_range=True,
        ),
        "pull_requests": CleaningSpec(
            required=("id", "head_repo_id", "base_repo_id", "head_commit_id", "base_commit_id", "pull_request_id"),
            outputs={
                "pr_id": F.col("id"),
                "head_project_id": F.col("head_repo_id"),
                "project_id": F.col("base_repo_id"),
                "head_commit_id": F.col("head_commit_id"),
                "base_commit_id": F.col("base_commit_id"),
                "pr_number": F.col("pull_request_id"),
            },
        ),
        "pull_request_history": CleaningSpec(
            required=("id", "pull_request_id", "created_at", "action", "actor_id"),
            outputs={
                "event_id": F.col("id"),
                "pr_id": F.col("pull_request_id"),
                "action": F.col("action"),
                "actor_id": F.col("actor_id"),
                "year": _year(),
            },
        ),
        "issues": CleaningSpec(
            required=("id", "repo_id", "created_at", "issue_id"),
            outputs={
                "issue_id": F.col("id"),
                "project_id": F.col("repo_id"),
                "issue_number": as_long("issue_id"),
                "year": _year(),
            },
            year_range=True,
        ),
        "issue_events": CleaningSpec(
            required=("event_id", "issue_id", "action", "created_at"),
            outputs={
                "event_id": as_long("event_id"),
                "issue_id": F.col("issue_id"),
                "action": F.col("action"),
                "year": _year(),
            },
            year_range=True,
        ),
    }


def rejection_reason(spec: CleaningSpec, years: tuple[int, int] = DEFAULT_YEARS) -> Column:
    """The first rule a raw row breaks, or null when the row is kept.

    Rules apply in order: a required column is null (or the language is empty),
    the language holds the null marker, the year lies outside ``years``.
    """
    broken_null = any_null(list(spec.required))
    if spec.language_rules:
        broken_null = broken_null | (F.col("language") == "")
    reason = F.when(broken_null, F.lit(REASON_NULL))
    if spec.language_rules:
        reason = reason.when(F.col("language").contains(NULL_MARKER), F.lit(REASON_MARKER))
    if spec.year_range:
        lo, hi = years
        reason = reason.when(~_year().between(lo, hi), F.lit(REASON_YEAR))
    return reason


def keep_condition(spec: CleaningSpec, years: tuple[int, int] = DEFAULT_YEARS) -> Column:
    """The filter that keeps exactly the rows :func:`rejection_reason` leaves null.

    Written as a conjunction of simple predicates so that the Parquet scan can
    push the null checks and the year bounds down.
    """
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    if spec.language_rules:
        cond = cond & (F.col("language") != "") & ~F.col("language").contains(NULL_MARKER)
    if spec.year_range:
        lo, hi = years
        cond = cond & _year().between(lo, hi) & year_bounds("created_at", years)
    return cond


def year_bounds(ts: str, years: tuple[int, int]) -> Column:
    """``lo-01-01 <= ts < (hi+1)-01-01`` on the raw timestamp: the year range as a predicate the
    Parquet scan can push down and use to skip row groups."""
    lo, hi = years
    start = F.lit(f"{lo:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{hi + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def clean_table(raw: DataFrame, table: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Clean one raw repository table: filter by its rules, then derive and rename its columns."""
    spec = cleaning_specs()[table]
    return raw.where(keep_condition(spec, years)).select(
        *[expr.alias(name) for name, expr in spec.outputs.items()]
    )


def rejected_rows(raw: DataFrame, table: str, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Raw rows that cleaning removes, each with the first ``reason`` that applies."""
    spec = cleaning_specs()[table]
    reason = rejection_reason(spec, years)
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def post_records(raw_posts: DataFrame) -> DataFrame:
    """Typed post records: the eight attributes cleaning uses, dates read as timestamps."""
    return raw_posts.select(
        F.col("id").alias("post_id"),
        F.col("post_type_id").alias("post_type"),
        F.col("owner_user_id").alias("owner_id"),
        F.col("score"),
        F.col("answer_count"),
        as_timestamp("creation_date").alias("created_at"),
        as_timestamp("closed_date").alias("closed_at"),
        F.col("tags"),
    )


def clean_posts(raw_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """One typed row per post row and per tag that names a listed language.

    ``languages`` is a one-column ``language`` table of bounded size (the top-n
    list), so it is broadcast into a semi join; every other null is kept.
    """
    tagged = post_records(raw_posts).select(
        "post_id", "post_type", "owner_id", "score", "answer_count", "created_at", "closed_at",
        F.explode(tag_items("tags")).alias("language"),
    )
    listed = tagged.join(F.broadcast(languages.select("language")), "language", "left_semi")
    return listed.select(
        "post_id", "post_type", "owner_id", "score", "answer_count", "created_at", "closed_at",
        "language", calendar_year("created_at").alias("year"),
    )


# Equivalent SQL (DuckDB) ---------------------------------------------------------------------
# The same cleaning rules in plain SQL over the raw tables registered under their own names;
# tests run each query's SQL in DuckDB and compare it with the Spark result.

CLEANED_TABLES_SQL = r"""
cl_users AS (
  SELECT id AS user_id, CAST(year(created_at) AS INT) AS year
  FROM users WHERE id IS NOT NULL AND created_at IS NOT NULL),
cl_projects AS (
  SELECT id AS project_id, owner_id, lower(language) AS language, CAST(year(created_at) AS INT) AS year
  FROM projects
  WHERE id IS NOT NULL AND owner_id IS NOT NULL AND language IS NOT NULL AND created_at IS NOT NULL
    AND language <> '' AND strpos(language, '\N') = 0),
cl_project_languages AS (
  SELECT project_id, language, CAST(year(created_at) AS INT) AS year
  FROM project_languages WHERE project_id IS NOT NULL AND language IS NOT NULL AND created_at IS NOT NULL),
cl_commits AS (
  SELECT id AS commit_id, author_id, committer_id, project_id, CAST(year(created_at) AS INT) AS year
  FROM commits
  WHERE id IS NOT NULL AND author_id IS NOT NULL AND committer_id IS NOT NULL AND project_id IS NOT NULL
    AND created_at IS NOT NULL AND year(created_at) BETWEEN {lo} AND {hi}),
cl_pull_requests AS (
  SELECT id AS pr_id, head_repo_id AS head_project_id, base_repo_id AS project_id, head_commit_id,
         base_commit_id, pull_request_id AS pr_number
  FROM pull_requests
  WHERE id IS NOT NULL AND head_repo_id IS NOT NULL AND base_repo_id IS NOT NULL
    AND head_commit_id IS NOT NULL AND base_commit_id IS NOT NULL AND pull_request_id IS NOT NULL),
cl_pull_request_history AS (
  SELECT id AS event_id, pull_request_id AS pr_id, action, actor_id, CAST(year(created_at) AS INT) AS year
  FROM pull_request_history
  WHERE id IS NOT NULL AND pull_request_id IS NOT NULL AND created_at IS NOT NULL AND action IS NOT NULL
    AND actor_id IS NOT NULL),
cl_issues AS (
  SELECT id AS issue_id, repo_id AS project_id, TRY_CAST(issue_id AS BIGINT) AS issue_number,
         CAST(year(created_at) AS INT) AS year
  FROM issues
  WHERE id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL AND issue_id IS NOT NULL
    AND year(created_at) BETWEEN {lo} AND {hi}),
cl_issue_events AS (
  SELECT TRY_CAST(event_id AS BIGINT) AS event_id, issue_id, action, CAST(year(created_at) AS INT) AS year
  FROM issue_events
  WHERE event_id IS NOT NULL AND issue_id IS NOT NULL AND action IS NOT NULL AND created_at IS NOT NULL
    AND year(created_at) BETWEEN {lo} AND {hi}),
top_langs AS (
  SELECT language FROM cl_projects GROUP BY language ORDER BY count(*) DESC, language ASC LIMIT {n}),
listed_projects AS (
  SELECT project_id, language FROM cl_projects WHERE language IN (SELECT language FROM top_langs)),
cl_posts AS (
  SELECT id AS post_id, post_type_id AS post_type, owner_user_id AS owner_id, score, answer_count,
         TRY_CAST(creation_date AS TIMESTAMP) AS created_at, TRY_CAST(closed_date AS TIMESTAMP) AS closed_at,
         tag AS language, CAST(year(TRY_CAST(creation_date AS TIMESTAMP)) AS INT) AS year
  FROM (SELECT *, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag FROM posts WHERE tags IS NOT NULL)
  WHERE tag IN (SELECT language FROM top_langs))
"""


def with_cleaned_sql(body: str, *ctes: str, years: tuple[int, int] = DEFAULT_YEARS, n: int = 50) -> str:
    """Prefix ``body`` with the cleaned-table CTEs (``cl_<table>``, ``top_langs``, ``listed_projects``)
    and then the extra ``ctes``, each written as ``name AS (...)``."""
    lo, hi = years
    parts = [CLEANED_TABLES_SQL.format(lo=lo, hi=hi, n=n).strip()] + [c.strip() for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body


def clean_table_sql(table: str, years: tuple[int, int] = DEFAULT_YEARS) -> str:
    return with_cleaned_sql(f"SELECT * FROM cl_{table}", years=years)


CLEAN_POSTS_SQL = with_cleaned_sql("SELECT * FROM cl_posts")
