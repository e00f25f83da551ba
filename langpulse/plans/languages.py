"""The language list every metric is restricted to, and where it meets post tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langpulse import DEFAULT_TOP_N
from langpulse.functions.columns import tag_items
from langpulse.operators.cleaning import with_cleaned_sql


def language_counts(projects: DataFrame) -> DataFrame:
    """Cleaned project rows per language, over all years."""
    return projects.groupBy("language").agg(F.count(F.lit(1)).alias("num_projects"))


def top_languages(projects: DataFrame, n: int = DEFAULT_TOP_N, with_counts: bool = False) -> DataFrame:
    """The ``n`` languages with the most cleaned projects; ties go to the smaller language text.

    The aggregate has one row per language, and the ranking is a top-``n``
    (a bounded heap per partition), so the result never exceeds ``n`` rows and
    is safe to broadcast.
    """
    ranked = language_counts(projects).orderBy(F.desc("num_projects"), F.asc("language")).limit(n)
    return ranked if with_counts else ranked.select("language")


def listed_projects(projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Cleaned projects whose language is on the list, as ``(project_id, language)``.

    The list is bounded by its ``n``, so it is broadcast; the project table is
    never broadcast, since it grows with the dump.
    """
    return (projects.join(F.broadcast(languages.select("language")), "language", "left_semi")
            .select("project_id", "language"))


def distinct_tags(raw_posts: DataFrame) -> DataFrame:
    """Every distinct tag written on a post row."""
    return raw_posts.select(F.explode(tag_items("tags")).alias("language")).distinct()


def language_tag_gap(projects: DataFrame, raw_posts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Listed languages that equal no post tag, with their project counts.

    The tag side is aggregated to distinct tags before the anti join, so only
    one row per tag crosses the shuffle.
    """
    listed = top_languages(projects, n, with_counts=True)
    return listed.join(distinct_tags(raw_posts), "language", "left_anti").select("language", "num_projects")


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

TOP_LANGUAGES_SQL = with_cleaned_sql("SELECT language FROM top_langs")

LANGUAGE_TAG_GAP_SQL = with_cleaned_sql("""
SELECT language, count(*) AS num_projects FROM cl_projects
WHERE language IN (SELECT language FROM top_langs)
  AND language NOT IN (SELECT DISTINCT unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) FROM posts
                       WHERE tags IS NOT NULL)
GROUP BY language""")
