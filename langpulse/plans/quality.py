"""Data-quality reports over the raw and cleaned dump: row accounting, rejections, orphans, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse.operators.cleaning import with_cleaned_sql


ORPHAN_CHECKS = (
    ("commits.project_id", "commits", "project_id", "projects", "project_id"),
    ("pull_requests.project_id", "pull_requests", "project_id", "projects", "project_id"),
    ("pull_request_history.pr_id", "pull_request_history", "pr_id", "pull_requests", "pr_id"),
    ("issues.project_id", "issues", "project_id", "projects", "project_id"),
    ("issue_events.issue_id", "issue_events", "issue_id", "issues", "issue_id"),
    ("projects.owner_id", "projects", "owner_id", "users", "id"),
)
"""Each reference-integrity check: its name, the source table and column, the target table and column."""


def orphan_count(source: DataFrame, column: str, target: DataFrame, target_column: str, name: str) -> DataFrame:
    """Rows of ``source`` whose ``column`` matches no ``target_column`` value.

    A row with a null reference matches nothing and counts as an orphan. The
    source is first counted per distinct reference value, so the anti join
    moves one row per value rather than one per fact.
    """
    per_value = source.groupBy(F.col(column).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    targets = target.select(F.col(target_column).alias("ref")).where(F.col("ref").isNotNull()).distinct()
    orphans = per_value.join(targets, "ref", "left_anti")
    total = per_value.agg(F.sum("n").alias("num_rows"))
    missing = orphans.agg(F.sum("n").alias("num_orphans"))
    stacked = total.select("num_rows", F.lit(None).cast("bigint").alias("num_orphans")).unionByName(
        missing.select(F.lit(None).cast("bigint").alias("num_rows"), "num_orphans"))
    return stacked.agg(
        F.coalesce(F.max("num_rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.coalesce(F.max("num_orphans"), F.lit(0)).cast("bigint").alias("num_orphans"),
    ).select(F.lit(name).alias("relation"), "num_rows", "num_orphans")


def orphan_references(cleaned: dict[str, DataFrame], raw_users: DataFrame) -> DataFrame:
    """The six reference checks of the cleaned repository tables."""
    targets = dict(cleaned, users=raw_users)
    frames = [orphan_count(cleaned[src], col, targets[tgt], tcol, name)
              for name, src, col, tgt, tcol in ORPHAN_CHECKS]
    return reduce(DataFrame.unionByName, frames)


def repeat_count(raw: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows over all columns, and their difference, for one table.

    Spark's grouping treats two nulls as equal and normalises NaN, so equal
    rows meet in one group. Distinct rows are counted by grouping on every
    column; the partial aggregation before the shuffle collapses local repeats.
    """
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").alias("num_rows"), F.count(F.lit(1)).alias("num_distinct_rows")).select(
        F.lit(table).alias("table_name"),
        F.coalesce(F.col("num_rows"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.col("num_distinct_rows").cast("bigint"),
        (F.coalesce(F.col("num_rows"), F.lit(0)) - F.col("num_distinct_rows")).cast("bigint").alias("num_repeats"),
    )


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

def _count_sql(table: str) -> str:
    return f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, " \
           f"(SELECT count(*) FROM cl_{table}) AS rows_kept"


CLEAN_REPOSITORY_DUMP_SQL = with_cleaned_sql("\nUNION ALL\n".join(
    _count_sql(t) for t in ("users", "projects", "project_languages", "commits", "pull_requests",
                            "pull_request_history", "issues", "issue_events")))

_REASONS = {
    "projects": ("id IS NULL OR owner_id IS NULL OR language IS NULL OR created_at IS NULL OR language = ''",
                 "strpos(language, '\\N') > 0", None),
    "commits": ("id IS NULL OR author_id IS NULL OR committer_id IS NULL OR project_id IS NULL "
                "OR created_at IS NULL", None, "year(created_at) NOT BETWEEN 2007 AND 2019"),
    "pull_requests": ("id IS NULL OR head_repo_id IS NULL OR base_repo_id IS NULL OR head_commit_id IS NULL "
                      "OR base_commit_id IS NULL OR pull_request_id IS NULL", None, None),
    "pull_request_history": ("id IS NULL OR pull_request_id IS NULL OR created_at IS NULL OR action IS NULL "
                             "OR actor_id IS NULL", None, None),
    "issues": ("id IS NULL OR repo_id IS NULL OR created_at IS NULL OR issue_id IS NULL", None,
               "year(created_at) NOT BETWEEN 2007 AND 2019"),
    "issue_events": ("event_id IS NULL OR issue_id IS NULL OR action IS NULL OR created_at IS NULL", None,
                     "year(created_at) NOT BETWEEN 2007 AND 2019"),
}


def _reason_sql(table: str) -> str:
    null_rule, marker_rule, year_rule = _REASONS[table]
    case = f"CASE WHEN {null_rule} THEN 'null'"
    if marker_rule:
        case += f" WHEN {marker_rule} THEN 'marker'"
    if year_rule:
        case += f" WHEN {year_rule} THEN 'year'"
    case += " END"
    return (f"SELECT '{table}' AS table_name, reason, count(*) AS num_rows "
            f"FROM (SELECT {case} AS reason FROM {table}) WHERE reason IS NOT NULL GROUP BY reason")


REJECTED_ROWS_SQL = "\nUNION ALL\n".join(_reason_sql(t) for t in _REASONS)

ORPHAN_REFERENCES_SQL = with_cleaned_sql("""
SELECT 'commits.project_id' AS relation, count(*) AS num_rows,
       count(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT project_id FROM cl_projects))
         AS num_orphans
FROM cl_commits
UNION ALL
SELECT 'pull_requests.project_id', count(*),
       count(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT project_id FROM cl_projects))
FROM cl_pull_requests
UNION ALL
SELECT 'pull_request_history.pr_id', count(*),
       count(*) FILTER (WHERE pr_id IS NULL OR pr_id NOT IN (SELECT pr_id FROM cl_pull_requests))
FROM cl_pull_request_history
UNION ALL
SELECT 'issues.project_id', count(*),
       count(*) FILTER (WHERE project_id IS NULL OR project_id NOT IN (SELECT project_id FROM cl_projects))
FROM cl_issues
UNION ALL
SELECT 'issue_events.issue_id', count(*),
       count(*) FILTER (WHERE issue_id IS NULL OR issue_id NOT IN (SELECT issue_id FROM cl_issues))
FROM cl_issue_events
UNION ALL
SELECT 'projects.owner_id', count(*),
       count(*) FILTER (WHERE owner_id IS NULL OR owner_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))
FROM cl_projects""")

REPEATED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS num_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS num_distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS num_repeats"
    for t in ("users", "projects", "project_languages", "commits", "pull_requests", "pull_request_history",
              "issues", "issue_events", "posts", "weblog", "accounts"))
