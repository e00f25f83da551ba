"""Yearly per-language metrics of the question-and-answer dump.

The panel measures read cleaned posts: one row per post row and listed
language tag (see :func:`langpulse.operators.cleaning.clean_posts`). A post
with two listed tags counts under both; repeated and updated post rows count
each time, as the panel defines them. The answer-timing analyses
(:func:`time_to_first_answer`, :func:`accepted_answer_rate`) instead take each
post at its latest version, since they follow links between posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langpulse.functions.columns import as_timestamp, calendar_year, date_boundaries, tag_items
from langpulse.operators.cleaning import with_cleaned_sql
from langpulse.operators.versions import latest_versions

KEYS = ["year", "language"]

QA_MEASURES = (
    "so_num_questions", "so_num_answers", "so_num_users", "so_total_score",
    "so_unanswered_questions", "so_avg_response_time",
)
PANEL_SCHEMA = "year int, language string, " + ", ".join(
    f"{m} {'double' if m == 'so_avg_response_time' else 'bigint'}" for m in QA_MEASURES)


def _is_question() -> Column:
    return F.col("post_type") == 1


def _unanswered() -> Column:
    return _is_question() & (F.col("answer_count") == 0)


def response_days() -> Column:
    """Calendar days from creation to closing; null unless both are known."""
    return date_boundaries("created_at", "closed_at")


def measure_columns() -> dict[str, Column]:
    """Aggregate expressions of the six Q&A measures, over cleaned post rows."""
    return {
        "so_num_questions": F.count_if(_is_question()),
        "so_num_answers": F.sum("answer_count"),
        "so_num_users": F.count_distinct("owner_id"),
        "so_total_score": F.sum("score"),
        "so_unanswered_questions": F.count_if(_unanswered()),
        "so_avg_response_time": F.avg(response_days()) / F.lit(3600.0),
    }


def dated(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("year").isNotNull())


def qa_metric(posts: DataFrame, measure: str) -> DataFrame:
    """One Q&A measure per year and language, over cleaned posts with a year."""
    agg = dated(posts).groupBy(*KEYS).agg(measure_columns()[measure].alias(measure))
    if measure == "so_num_questions":
        agg = agg.where(F.col(measure) > 0)
    return agg


def so_num_questions(posts: DataFrame) -> DataFrame:
    """Question rows per year and language; groups without a question are left out."""
    return qa_metric(posts, "so_num_questions")


def so_num_answers(posts: DataFrame) -> DataFrame:
    """Sum of answer counts, so answers fall in the question's year."""
    return qa_metric(posts, "so_num_answers")


def so_num_users(posts: DataFrame) -> DataFrame:
    """Distinct non-null owners of tagged posts."""
    return qa_metric(posts, "so_num_users")


def so_total_score(posts: DataFrame) -> DataFrame:
    """Sum of post scores; can be negative."""
    return qa_metric(posts, "so_total_score")


def so_unanswered_questions(posts: DataFrame) -> DataFrame:
    """Questions whose answer count is zero; 0 for groups with none."""
    return qa_metric(posts, "so_unanswered_questions")


def so_avg_response_time(posts: DataFrame) -> DataFrame:
    """Mean calendar days to close, divided by 3600 (the unit the metric is defined in)."""
    return qa_metric(posts, "so_avg_response_time")


def qa_panel(posts: DataFrame) -> DataFrame:
    """All six measures in one aggregation: one scan of the posts, one shuffle.

    The single distinct count shares its shuffle with the other measures, and
    its grouping key includes the owner, so a hot language-year is spread over
    owners. A group without a question gets a null question count.
    """
    cols = measure_columns()
    agg = dated(posts).groupBy(*KEYS).agg(*[cols[m].alias(m) for m in QA_MEASURES])
    return agg.withColumn("so_num_questions", F.nullif(F.col("so_num_questions"), F.lit(0)))


def so_totals_per_year(raw_posts: DataFrame) -> DataFrame:
    """Questions, answers and distinct askers per creation year over all post rows, ignoring tags."""
    posts = raw_posts.select(
        calendar_year(as_timestamp("creation_date")).alias("year"), "post_type_id", "owner_user_id")
    return posts.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count_if(F.col("post_type_id") == 1).alias("num_questions"),
        F.count_if(F.col("post_type_id") == 2).alias("num_answers"),
        F.count_distinct(F.when(F.col("post_type_id") == 1, F.col("owner_user_id"))).alias("num_askers"),
    )


def tag_counts(raw_posts: DataFrame) -> DataFrame:
    """(post row, tag) pairs per distinct tag, all tags, repeats counted."""
    tags = raw_posts.select(F.explode(tag_items("tags")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("num_posts"))


def response_time_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Closed-post count and approximate median and 90th-percentile days to close per language.

    ``percentile_approx`` keeps a bounded quantile summary per group on each
    task and merges them, so a language holding most posts never gathers its
    values in one place; rank error is at most ``1/accuracy`` of the count.
    """
    closed = posts.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    days = closed.select("language", response_days().cast("bigint").alias("d"))
    return days.groupBy("language").agg(
        F.count(F.lit(1)).alias("num_closed"),
        F.percentile_approx("d", 0.5, accuracy).cast("bigint").alias("p50_days"),
        F.percentile_approx("d", 0.9, accuracy).cast("bigint").alias("p90_days"),
    )


def approx_so_num_users(posts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct owners per year and language from HLL sketches."""
    agg = dated(posts).groupBy(*KEYS).agg(F.hll_sketch_agg("owner_id", lg_config_k).alias("sk"))
    return agg.select(*KEYS, F.hll_sketch_estimate("sk").alias("so_num_users_est"))



def latest_posts(raw_posts: DataFrame) -> DataFrame:
    """Each post at its latest version (greatest ``last_activity_date``), typed as cleaning types it."""
    cols = ["id", "post_type_id", "parent_id", "accepted_answer_id", "creation_date", "tags", "last_activity_date"]
    latest = latest_versions(raw_posts.select(*cols), ["id"], "last_activity_date")
    return latest.select("id", "post_type_id", "parent_id", "accepted_answer_id", "tags",
                         as_timestamp("creation_date").alias("created_at"))


def tagged_questions(latest: DataFrame, languages: DataFrame) -> DataFrame:
    """Latest-version questions with a readable creation date, one row per distinct listed language tag."""
    questions = latest.where((F.col("post_type_id") == 1) & F.col("created_at").isNotNull())
    tagged = questions.select("id", "accepted_answer_id", "created_at",
                              F.explode(F.array_distinct(tag_items("tags"))).alias("language"))
    listed = tagged.join(F.broadcast(languages.select("language")), "language", "left_semi")
    return listed.withColumn("year", calendar_year("created_at"))


def time_to_first_answer(raw_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Per question year and listed language: questions, answered questions, mean and median days to the first answer.

    Posts are taken at their latest version. Answers are reduced to the
    earliest creation time per parent question before the join, so a question
    with very many answers reaches the join as one row.
    """
    latest = latest_posts(raw_posts)
    first = (latest.where((F.col("post_type_id") == 2) & F.col("parent_id").isNotNull()
                          & F.col("created_at").isNotNull())
             .groupBy(F.col("parent_id").alias("id")).agg(F.min("created_at").alias("answered_at")))
    joined = tagged_questions(latest, languages).join(first, "id", "left")
    days = date_boundaries("created_at", "answered_at")
    return joined.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.count("answered_at").alias("num_answered"),
        F.avg(days).alias("avg_days_to_first_answer"),
        F.percentile_approx(days, 0.5, 10000).cast("bigint").alias("p50_days_to_first_answer"),
    )


def accepted_answer_rate(raw_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Per question year and listed language: questions, those whose accepted answer is in the dump, and the share."""
    latest = latest_posts(raw_posts)
    answers = latest.where(F.col("post_type_id") == 2).select(
        F.col("id").alias("accepted_answer_id"), F.lit(1).alias("a"))
    flagged = tagged_questions(latest, languages).join(answers, "accepted_answer_id", "left")
    return flagged.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_questions"),
        F.count("a").alias("num_accepted"),
        (F.count("a") / F.count(F.lit(1))).alias("accepted_rate"),
    )

# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

QA_PANEL_CTE = """
qa AS (
  SELECT year, language,
         nullif(count(*) FILTER (WHERE post_type = 1), 0) AS so_num_questions,
         CAST(sum(answer_count) AS BIGINT) AS so_num_answers,
         count(DISTINCT owner_id) AS so_num_users,
         CAST(sum(score) AS BIGINT) AS so_total_score,
         count(*) FILTER (WHERE post_type = 1 AND answer_count = 0) AS so_unanswered_questions,
         avg(CAST(closed_at AS DATE) - CAST(created_at AS DATE)) / 3600.0 AS so_avg_response_time
  FROM cl_posts WHERE year IS NOT NULL GROUP BY year, language)"""

QA_METRICS_SQL = with_cleaned_sql("SELECT * FROM qa", QA_PANEL_CTE)

SO_NUM_QUESTIONS_SQL = with_cleaned_sql(
    "SELECT year, language, so_num_questions FROM qa WHERE so_num_questions IS NOT NULL", QA_PANEL_CTE)
SO_NUM_ANSWERS_SQL = with_cleaned_sql("SELECT year, language, so_num_answers FROM qa", QA_PANEL_CTE)
SO_NUM_USERS_SQL = with_cleaned_sql("SELECT year, language, so_num_users FROM qa", QA_PANEL_CTE)
SO_TOTAL_SCORE_SQL = with_cleaned_sql("SELECT year, language, so_total_score FROM qa", QA_PANEL_CTE)
SO_UNANSWERED_QUESTIONS_SQL = with_cleaned_sql(
    "SELECT year, language, so_unanswered_questions FROM qa", QA_PANEL_CTE)
SO_AVG_RESPONSE_TIME_SQL = with_cleaned_sql("SELECT year, language, so_avg_response_time FROM qa", QA_PANEL_CTE)

SO_TOTALS_PER_YEAR_SQL = """
SELECT CAST(year(TRY_CAST(creation_date AS TIMESTAMP)) AS INT) AS year,
       count(*) FILTER (WHERE post_type_id = 1) AS num_questions,
       count(*) FILTER (WHERE post_type_id = 2) AS num_answers,
       count(DISTINCT owner_user_id) FILTER (WHERE post_type_id = 1) AS num_askers
FROM posts WHERE TRY_CAST(creation_date AS TIMESTAMP) IS NOT NULL GROUP BY 1"""

TAG_COUNTS_SQL = """
SELECT tag, count(*) AS num_posts
FROM (SELECT unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag FROM posts WHERE tags IS NOT NULL)
GROUP BY tag"""

LATEST_POSTS_CTES = (
    """latest AS (
  SELECT DISTINCT id, post_type_id, parent_id, accepted_answer_id, tags,
         TRY_CAST(creation_date AS TIMESTAMP) AS created_at
  FROM posts p WHERE last_activity_date = (SELECT max(last_activity_date) FROM posts q WHERE q.id = p.id))""",
    """tq AS (
  SELECT id, accepted_answer_id, created_at, tag AS language, CAST(year(created_at) AS INT) AS year
  FROM (SELECT *, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag FROM latest
        WHERE post_type_id = 1 AND created_at IS NOT NULL AND tags IS NOT NULL)
  WHERE tag IN (SELECT language FROM top_langs))""",
)

TIME_TO_FIRST_ANSWER_SQL = with_cleaned_sql("""
SELECT year, language, count(*) AS num_questions, count(answered_at) AS num_answered,
       avg(CAST(answered_at AS DATE) - CAST(created_at AS DATE)) AS avg_days_to_first_answer
FROM (SELECT DISTINCT * FROM tq) LEFT JOIN (SELECT parent_id AS id, min(created_at) AS answered_at FROM latest
                   WHERE post_type_id = 2 AND parent_id IS NOT NULL AND created_at IS NOT NULL
                   GROUP BY parent_id) f USING (id)
GROUP BY year, language""", *LATEST_POSTS_CTES)

ACCEPTED_ANSWER_RATE_SQL = with_cleaned_sql("""
SELECT year, language, count(*) AS num_questions,
       count(*) FILTER (WHERE accepted_answer_id IN (SELECT id FROM latest WHERE post_type_id = 2)) AS num_accepted,
       count(*) FILTER (WHERE accepted_answer_id IN (SELECT id FROM latest WHERE post_type_id = 2)) / count(*)
         AS accepted_rate
FROM (SELECT DISTINCT * FROM tq) GROUP BY year, language""", *LATEST_POSTS_CTES)
