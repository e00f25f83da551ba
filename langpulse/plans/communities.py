"""The people behind each listed language: newcomers, core authors, overlaps, countries, and how long projects live.

Contributors are the commit authors and pull-request openers that
:func:`langpulse.plans.repositories.num_users` counts. All inputs are cleaned
tables unless a parameter is named ``raw_...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langpulse import DEFAULT_YEARS
from langpulse.functions.columns import as_timestamp, calendar_year, tag_items
from langpulse.operators import cleaning
from langpulse.operators.cleaning import with_cleaned_sql
from langpulse.operators.components import connected_components
from langpulse.operators.idsets import merged_sets, num_members
from langpulse.operators.versions import latest_versions
from langpulse.plans.languages import listed_projects
from langpulse.plans.repositories import ACTIVITY_CTE, KEYS


def project_lifetime(commits: DataFrame, projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Median years from a project's creation to its last commit, per creation year and listed language.

    Projects without a commit are left out. Imported history can make a lifetime
    negative. The median is exact: a group holds only as many distinct values as there are years.
    """
    last = commits.groupBy("project_id").agg(F.max("year").alias("last_year"))
    listed = projects.join(F.broadcast(languages.select("language")), "language", "left_semi")
    return listed.join(last, "project_id").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("num_projects_with_commits"),
        F.median(F.col("last_year") - F.col("year")).alias("median_years"))


def newcomer_share(users: DataFrame, first_year: int = DEFAULT_YEARS[0]) -> DataFrame:
    """Contributors per year and language, and those never active in the language before.

    ``users`` has ``year``, ``language`` and ``user_id``. Up to ``first_year`` everyone
    would look new, because older commits are not in the data, so newcomers are null.
    Each person's years in a language are few, so they are gathered in one row.
    """
    spans = users.groupBy("language", "user_id").agg(F.collect_set("year").alias("years"))
    active = spans.select("language", F.array_min("years").alias("since"), F.explode("years").alias("year"))
    counted = active.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("num_users"),
                                        F.count_if(F.col("year") == F.col("since")).alias("num_newcomers"))
    known = F.when(F.col("year") > first_year, F.col("num_newcomers"))
    return counted.select(*KEYS, "num_users", known.alias("num_newcomers"),
                          (known / F.col("num_users")).alias("newcomer_share"))


def contributors_per_period(users: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct contributors per language and period of whole years, for every period within ``years``.

    ``users`` has ``year``, ``language`` and ``user_id``. A person's active years in a language
    are the bits of one number. People with the same years are then counted together, so
    every period is summed up from a few thousand counts a language, never from people.
    """
    first, last = years
    bit = F.call_function("shiftleft", F.lit(1), F.col("year") - first)
    active = (users.where(F.col("year").between(first, last)).groupBy("language", "user_id").agg(F.bit_or(bit).alias("active"))
              .groupBy("language", "active").agg(F.count(F.lit(1)).alias("n")))
    periods = [(a, b, sum(1 << (y - first) for y in range(a, b + 1))) for a in range(first, last + 1) for b in range(a, last + 1)]
    period = F.explode(F.array(*(F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year"), F.lit(mask).alias("mask"))
                                 for a, b, mask in periods))).alias("period")
    return (active.select("language", "active", "n", period).where(F.col("active").bitwiseAND(F.col("period.mask")) != 0)
            .groupBy("language", "period.first_year", "period.last_year").agg(F.sum("n").alias("num_users")))


def recent_contributors(sets: DataFrame, span: int = 3, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct contributors per language in each year and in the ``span`` years that end with it.

    ``sets`` has the contributors of each ``year`` and ``language`` (see :func:`langpulse.operators.idsets.id_sets`).
    A year without contributors has a row if one of the years before it in the span has some. Activity outside
    ``years`` doesn't count.
    """
    sets = sets.where(F.col("year").between(*years))
    own = sets.groupBy(*KEYS).agg(num_members().alias("num_users"))
    ends = F.explode(F.sequence(F.col("year"), F.least(F.col("year") + span - 1, F.lit(years[1])))).alias("year")
    recent = merged_sets(sets.select(ends, "language", "bucket", "members"), KEYS).groupBy(*KEYS).agg(num_members().alias("num_recent_users"))
    return recent.join(own, KEYS, "left").select(*KEYS, F.coalesce("num_users", F.lit(0)).alias("num_users"), "num_recent_users")


def language_migration(commits: DataFrame, projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Authors by their main language in one year and in the year before: ``year``, ``from_language``, ``to_language``.

    The main language has most of an author's commits in a year; the first by name on a tie.
    Only authors with commits in both years count.
    """
    per_project = commits.where("author_id is not null").groupBy("year", "project_id", "author_id").agg(F.count(F.lit(1)).alias("n"))
    per_language = (per_project.join(listed_projects(projects, languages), "project_id")
                    .groupBy("author_id", "year", "language").agg(F.sum("n").alias("n")))
    main = per_language.groupBy("author_id", "year").agg(F.min_by("language", F.struct(-F.col("n"), "language")).alias("language"))
    # Each year stands for itself and for the year before the next one, so one shuffle brings both together.
    none = F.lit(None).cast("string")
    place = lambda year, before, now: F.struct(year.alias("year"), before.alias("from_language"), now.alias("to_language"))
    places = F.array(place(F.col("year"), none, F.col("language")), place(F.col("year") + 1, F.col("language"), none))
    pairs = main.select("author_id", F.explode(places).alias("p")).select("author_id", "p.*")
    moves = pairs.groupBy("author_id", "year").agg(F.max("from_language").alias("from_language"), F.max("to_language").alias("to_language"))
    return moves.dropna().groupBy("year", "from_language", "to_language").agg(F.count(F.lit(1)).alias("num_authors"))


def core_contributors(commits: DataFrame, projects: DataFrame, languages: DataFrame) -> DataFrame:
    """The fewest authors who made half of a language's commits, per year.

    Authors with equally many commits are interchangeable, so they are counted per
    number of commits before they are ranked. A language-year with N commits has at
    most about sqrt(2 N) such numbers, and no task sorts all of its authors.
    """
    per_project = commits.groupBy("year", "project_id", "author_id").agg(F.count(F.lit(1)).alias("n"))
    per_author = (per_project.join(listed_projects(projects, languages), "project_id")
                  .groupBy(*KEYS, "author_id").agg(F.sum("n").alias("n")))
    alike = per_author.groupBy(*KEYS, "n").agg(F.count(F.lit(1)).alias("authors"))
    group = Window.partitionBy(*KEYS)
    made = F.col("n") * F.col("authors")
    ranked = alike.select(*KEYS, "n", "authors", F.sum(made).over(group).alias("total"),
                          (F.sum(made).over(group.orderBy(F.desc("n"))) - made).alias("before"))
    needed = F.expr("greatest(0, least(authors, (total - 2 * before + 2 * n - 1) div (2 * n)))")
    return ranked.groupBy(*KEYS).agg(F.max("total").alias("num_commits"), F.sum("authors").alias("num_authors"),
                                     F.sum(needed).alias("num_core_authors"))


def shared_contributors(users: DataFrame) -> DataFrame:
    """People who contribute to both of two languages, per pair, and their share of those in either.

    People with the same set of languages are counted together first; pairs are
    formed per distinct set, not per person. A set has at most the listed languages.
    """
    sets = (users.groupBy("user_id").agg(F.sort_array(F.collect_set("language")).alias("languages"))
            .groupBy("languages").agg(F.count(F.lit(1)).alias("n")))
    sizes = sets.select(F.explode("languages").alias("language"), "n").groupBy("language").agg(F.sum("n").alias("size"))
    side = lambda name: F.broadcast(sizes.select(F.col("language").alias(f"language_{name}"), F.col("size").alias(name)))
    pairs = (sets.select("languages", "n", F.explode("languages").alias("language_a"))
             .select("n", "language_a", F.explode(F.filter("languages", lambda x: x > F.col("language_a"))).alias("language_b"))
             .groupBy("language_a", "language_b").agg(F.sum("n").alias("num_shared")))
    return pairs.join(side("a"), "language_a").join(side("b"), "language_b").select(
        "language_a", "language_b", "num_shared",
        (F.col("num_shared") / (F.col("a") + F.col("b") - F.col("num_shared"))).alias("overlap"))


def contributor_countries(users: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Contributors per language and profile country over all years; the country is null where it is unknown."""
    members = users.select("language", "user_id").distinct()
    profiles = raw_users.select(F.col("id").alias("user_id"), "country_code")
    return members.join(profiles, "user_id", "left").groupBy("language", "country_code").agg(
        F.count(F.lit(1)).alias("num_users"))


def language_code_size(raw_project_languages: DataFrame, languages: DataFrame) -> DataFrame:
    """Projects that hold code in each listed language, and its bytes at each project's latest snapshot."""
    snapshots = (raw_project_languages.select("project_id", F.lower("language").alias("language"), "bytes", "created_at")
                 .dropna().join(F.broadcast(languages.select("language")), "language", "left_semi"))
    latest = snapshots.groupBy("project_id", "language").agg(F.max(F.struct("created_at", "bytes")).alias("s"))
    return latest.groupBy("language").agg(F.count(F.lit(1)).alias("num_projects"),
                                          F.sum("s.bytes").cast("bigint").alias("total_bytes"))


def first_question_reception(raw_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """How people's first questions fare against later ones, per year and listed language tag.

    A first question is its owner's earliest, whatever its tags. Its id is found by
    aggregation and joined back by id, so an owner of very many questions stays spread out.
    """
    columns = ["id", "post_type_id", "owner_user_id", "creation_date", "tags", "answer_count", "score", "last_activity_date"]
    asked = (latest_versions(raw_posts.select(*columns), ["id"], "last_activity_date")
             .withColumn("created_at", as_timestamp("creation_date"))
             .where("post_type_id = 1 and owner_user_id is not null and created_at is not null"))
    first = (asked.groupBy("owner_user_id").agg(F.min(F.struct("created_at", "id")).alias("q"))
             .select(F.col("q.id").alias("id"), F.lit(True).alias("is_first")))
    tagged = (asked.select("id", "created_at", "answer_count", "score",
                           F.explode(F.array_distinct(tag_items("tags"))).alias("language"))
              .join(F.broadcast(languages.select("language")), "language", "left_semi").join(first, "id", "left"))
    return tagged.groupBy(calendar_year("created_at").alias("year"), "language",
                          F.coalesce("is_first", F.lit(False)).alias("is_first")).agg(
        F.count(F.lit(1)).alias("num_questions"), F.count_if(F.col("answer_count") == 0).alias("num_unanswered"),
        F.avg("score").alias("avg_score"))


def answering_community(raw_posts: DataFrame, languages: DataFrame) -> DataFrame:
    """Answers per year and listed language tag of their question, who wrote them, and how many of those ask there too.

    The year is the answer's own. Someone asks there too if they own a question with the tag from
    that year or an earlier one. Answers are counted per question, person and year before they
    meet the question, and people are counted from one row per year, language and person.
    """
    columns = ["id", "post_type_id", "parent_id", "owner_user_id", "creation_date", "tags", "last_activity_date"]
    posts = (latest_versions(raw_posts.select(*columns), ["id"], "last_activity_date")
             .withColumn("year", calendar_year(as_timestamp("creation_date"))).where("year is not null"))
    questions = (posts.where("post_type_id = 1")
                 .select("id", "owner_user_id", "year", F.explode(F.array_distinct(tag_items("tags"))).alias("language"))
                 .join(F.broadcast(languages.select("language")), "language", "left_semi"))
    asked = (questions.where("owner_user_id is not null").groupBy("language", "owner_user_id")
             .agg(F.min("year").alias("asked_since")))
    answers = (posts.where("post_type_id = 2 and parent_id is not null")
               .groupBy(F.col("parent_id").alias("id"), "owner_user_id", "year").agg(F.count(F.lit(1)).alias("n")))
    people = (answers.join(questions.select("id", "language"), "id")
              .groupBy(*KEYS, "owner_user_id").agg(F.sum("n").alias("n")))
    return people.join(asked, ["language", "owner_user_id"], "left").groupBy(*KEYS).agg(
        F.sum("n").alias("num_answers"), F.count("owner_user_id").alias("num_answerers"),
        F.count_if(F.col("asked_since") <= F.col("year")).alias("num_also_asked"))


def first_pull_request_reception(raw_history: DataFrame, pull_requests: DataFrame, projects: DataFrame,
                                 languages: DataFrame) -> DataFrame:
    """How people's first pull requests fare against later ones, per opening year and language of the base project.

    The earliest opening event names the opener. A pull request is ignored if nobody else ever
    acted on it: the least and the greatest actor are both the opener, so no list of actors is
    kept. A person's first pull request may be in any known pull request's project, listed or not.
    """
    events = raw_history.where(cleaning.keep_condition(cleaning.cleaning_specs()["pull_request_history"]))
    opening = F.when(F.col("action") == "opened", F.struct("created_at", "id", "actor_id"))
    opened = (events.groupBy(F.col("pull_request_id").alias("pr_id"))
              .agg(F.min(opening).alias("o"), F.max(F.col("action") == "merged").alias("merged"),
                   F.min("actor_id").alias("least"), F.max("actor_id").alias("greatest")).where("o is not null")
              .select("pr_id", "merged", F.col("o.created_at").alias("opened_at"), F.col("o.actor_id").alias("opener"),
                      (F.col("least") == F.col("greatest")).alias("ignored"))
              .join(pull_requests.select("pr_id", "project_id").distinct(), "pr_id"))
    first = (opened.groupBy("opener").agg(F.min(F.struct("opened_at", "pr_id")).alias("p"))
             .select(F.col("p.pr_id").alias("pr_id"), F.lit(True).alias("is_first")))
    placed = opened.join(first, "pr_id", "left").join(listed_projects(projects, languages), "project_id")
    return placed.groupBy(calendar_year("opened_at").alias("year"), "language",
                          F.coalesce("is_first", F.lit(False)).alias("is_first")).agg(
        F.count(F.lit(1)).alias("num_pull_requests"), F.count_if("merged").alias("num_merged"),
        F.count_if("ignored").alias("num_ignored"))


def contributor_networks(activity: DataFrame, projects: DataFrame, languages: DataFrame) -> DataFrame:
    """Groups of each listed language's contributors that shared projects connect, directly or through others.

    ``activity`` has ``user_id`` and ``project_id``. A person links all their projects of a language to
    the least of them. So the graph has projects as its nodes and no pairs of people, and a person
    belongs to the network of their least project.
    """
    member = ["language", "user_id"]
    active = activity.select("user_id", "project_id").distinct().join(listed_projects(projects, languages), "project_id")
    home = active.groupBy(*member).agg(F.min("project_id").alias("home"))
    links = active.join(home, member).where("project_id != home").select(F.col("home").alias("a"), F.col("project_id").alias("b"))
    networks = connected_components(links).select(F.col("node").alias("home"), "component")
    # People are counted per project first, so a popular project brings one row.
    sizes = (home.groupBy("language", "home").agg(F.count(F.lit(1)).alias("n")).join(networks, "home", "left")
             .groupBy("language", F.coalesce("component", "home").alias("network")).agg(F.sum("n").alias("n")))
    return sizes.groupBy("language").agg(
        F.sum("n").alias("num_users"), F.count(F.lit(1)).alias("num_networks"), F.max("n").alias("largest_network"),
        F.count_if(F.col("n") == 1).alias("num_alone"))


# Equivalent SQL (DuckDB) over the raw tables, for tests -------------------------------------

MEMBERS_CTE = """
members AS (SELECT DISTINCT a.year, p.language, a.user_id FROM acts a JOIN listed_projects p USING (project_id))"""

PROJECT_LIFETIME_SQL = with_cleaned_sql("""
SELECT p.year, p.language, count(*) AS num_projects_with_commits, median(c.last_year - p.year) AS median_years
FROM cl_projects p JOIN (SELECT project_id, max(year) AS last_year FROM cl_commits GROUP BY 1) c USING (project_id)
WHERE p.language IN (SELECT language FROM top_langs) GROUP BY 1, 2""")

NEWCOMER_SHARE_SQL = with_cleaned_sql("""
SELECT year, language, count(*) AS num_users,
       CASE WHEN year > 2007 THEN count(*) FILTER (WHERE is_new) END AS num_newcomers,
       CASE WHEN year > 2007 THEN count(*) FILTER (WHERE is_new) / count(*) END AS newcomer_share
FROM (SELECT *, NOT EXISTS (SELECT 1 FROM members e WHERE e.language = m.language AND e.user_id = m.user_id
                            AND e.year < m.year) AS is_new FROM members m)
GROUP BY year, language""", ACTIVITY_CTE, MEMBERS_CTE)

CORE_CONTRIBUTORS_SQL = with_cleaned_sql("""
SELECT year, language, CAST(sum(n) AS BIGINT) AS num_commits, count(*) AS num_authors,
       count(*) FILTER (WHERE 2 * (running - n) < total) AS num_core_authors
FROM (SELECT *, sum(n) OVER (PARTITION BY year, language) AS total,
             sum(n) OVER (PARTITION BY year, language ORDER BY n DESC, author_id ROWS UNBOUNDED PRECEDING) AS running
      FROM (SELECT c.year, p.language, c.author_id, count(*) AS n FROM cl_commits c
            JOIN listed_projects p USING (project_id) GROUP BY 1, 2, 3))
GROUP BY year, language""")

SHARED_CONTRIBUTORS_SQL = with_cleaned_sql("""
SELECT a.language AS language_a, b.language AS language_b, count(*) AS num_shared,
       count(*) / (SELECT count(DISTINCT user_id) FROM m WHERE language IN (a.language, b.language)) AS overlap
FROM m a JOIN m b ON a.user_id = b.user_id AND a.language < b.language
GROUP BY 1, 2""", ACTIVITY_CTE, MEMBERS_CTE, "m AS (SELECT DISTINCT language, user_id FROM members)")

CONTRIBUTOR_COUNTRIES_SQL = with_cleaned_sql("""
SELECT m.language, u.country_code, count(DISTINCT m.user_id) AS num_users
FROM members m LEFT JOIN users u ON u.id = m.user_id GROUP BY 1, 2""", ACTIVITY_CTE, MEMBERS_CTE)

LANGUAGE_CODE_SIZE_SQL = with_cleaned_sql("""
SELECT language, count(*) AS num_projects, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM (SELECT project_id, lower(language) AS language, bytes,
             row_number() OVER (PARTITION BY project_id, lower(language) ORDER BY created_at DESC, bytes DESC) AS r
      FROM project_languages
      WHERE project_id IS NOT NULL AND language IS NOT NULL AND bytes IS NOT NULL AND created_at IS NOT NULL)
WHERE r = 1 AND language IN (SELECT language FROM top_langs) GROUP BY language""")

FIRST_QUESTION_RECEPTION_SQL = with_cleaned_sql("""
SELECT CAST(year(created_at) AS INT) AS year, tag AS language, is_first, count(*) AS num_questions,
       count(*) FILTER (WHERE answer_count = 0) AS num_unanswered, avg(score) AS avg_score
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))) AS tag FROM asked WHERE tags IS NOT NULL)
WHERE tag IN (SELECT language FROM top_langs) GROUP BY 1, 2, 3""",
    """asked AS (
  SELECT *, row_number() OVER (PARTITION BY owner_user_id ORDER BY created_at, id) = 1 AS is_first
  FROM (SELECT *, TRY_CAST(creation_date AS TIMESTAMP) AS created_at,
               row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) AS version FROM posts)
  WHERE version = 1 AND post_type_id = 1 AND owner_user_id IS NOT NULL AND created_at IS NOT NULL)""")

CONTRIBUTORS_PER_PERIOD_SQL = with_cleaned_sql("""
SELECT language, CAST(a.y AS INTEGER) AS first_year, CAST(b.y AS INTEGER) AS last_year, count(DISTINCT user_id) AS num_users
FROM members JOIN range(2007, 2020) a(y) ON year >= a.y JOIN range(2007, 2020) b(y) ON year <= b.y AND b.y >= a.y
GROUP BY 1, 2, 3""", ACTIVITY_CTE, MEMBERS_CTE)

RECENT_CONTRIBUTORS_SQL = with_cleaned_sql("""
SELECT CAST(y AS INTEGER) AS year, language, count(DISTINCT user_id) FILTER (WHERE members.year = y) AS num_users,
       count(DISTINCT user_id) AS num_recent_users
FROM members JOIN range(2007, 2020) r(y) ON members.year BETWEEN y - 2 AND y
GROUP BY y, language""", ACTIVITY_CTE, MEMBERS_CTE)

LANGUAGE_MIGRATION_SQL = with_cleaned_sql("""
SELECT b.year, a.language AS from_language, b.language AS to_language, count(*) AS num_authors
FROM main a JOIN main b ON a.author_id = b.author_id AND b.year = a.year + 1
GROUP BY 1, 2, 3""", """main AS (
    SELECT author_id, c.year, p.language FROM cl_commits c JOIN listed_projects p USING (project_id) WHERE author_id IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY author_id, c.year ORDER BY count(*) DESC, p.language) = 1)""")

ANSWERING_COMMUNITY_SQL = with_cleaned_sql("""
SELECT a.year, q.language, count(*) AS num_answers, count(DISTINCT a.owner_user_id) AS num_answerers,
       count(DISTINCT a.owner_user_id) FILTER (WHERE EXISTS (
         SELECT 1 FROM asked o WHERE o.language = q.language AND o.owner_user_id = a.owner_user_id AND o.year <= a.year))
         AS num_also_asked
FROM dated a JOIN asked q ON q.id = a.parent_id WHERE a.post_type_id = 2 GROUP BY 1, 2""",
    """dated AS (SELECT *, CAST(year(TRY_CAST(creation_date AS TIMESTAMP)) AS INT) AS year FROM posts
      WHERE TRY_CAST(creation_date AS TIMESTAMP) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_activity_date DESC) = 1)""",
    """asked AS (SELECT * FROM (SELECT id, owner_user_id, year,
        unnest(list_distinct(regexp_extract_all(tags, '<([^<>]+)>', 1))) AS language FROM dated
        WHERE post_type_id = 1 AND tags IS NOT NULL) WHERE language IN (SELECT language FROM top_langs))""")

FIRST_PULL_REQUEST_RECEPTION_SQL = with_cleaned_sql("""
SELECT CAST(year(created_at) AS INT) AS year, language, is_first, count(*) AS num_pull_requests,
       count(*) FILTER (WHERE pr_id IN (SELECT pr_id FROM cl_pull_request_history WHERE action = 'merged')) AS num_merged,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cl_pull_request_history h WHERE h.pr_id = r.pr_id
                                          AND h.actor_id <> r.actor_id)) AS num_ignored
FROM (SELECT *, row_number() OVER (PARTITION BY actor_id ORDER BY created_at, pr_id) = 1 AS is_first FROM opened) r
JOIN listed_projects USING (project_id) GROUP BY 1, 2, 3""",
    """opened AS (SELECT p.pr_id, p.project_id, h.actor_id, h.created_at
      FROM (SELECT DISTINCT pr_id, project_id FROM cl_pull_requests) p
      JOIN pull_request_history h ON h.pull_request_id = p.pr_id
      WHERE h.action = 'opened' AND h.id IS NOT NULL AND h.actor_id IS NOT NULL AND h.created_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY p.pr_id ORDER BY h.created_at, h.id) = 1)""")

CONTRIBUTOR_NETWORKS_SQL = with_cleaned_sql("""
SELECT language, CAST(sum(n) AS BIGINT) AS num_users, count(*) AS num_networks, max(n) AS largest_network,
       count(*) FILTER (WHERE n = 1) AS num_alone
FROM (SELECT language, network, count(*) AS n
      FROM (SELECT m.language, m.user_id, min(r.target) AS network FROM m JOIN reach r ON r.source = m.project_id GROUP BY 1, 2)
      GROUP BY 1, 2)
GROUP BY 1""", ACTIVITY_CTE,
    "m AS (SELECT DISTINCT p.language, a.user_id, a.project_id FROM acts a JOIN listed_projects p USING (project_id))",
    """links AS (SELECT DISTINCT a.project_id AS source, b.project_id AS target
      FROM m a JOIN m b ON a.language = b.language AND a.user_id = b.user_id)""",
    """reach AS (SELECT * FROM links
      UNION SELECT r.source, l.target FROM reach r JOIN links l ON l.source = r.target)""",
).replace("WITH", "WITH RECURSIVE", 1)
