"""Runnable jobs: each reads a raw zone, runs one step end to end, writes its outputs and returns its result.

Every job takes ``(spark, root)`` where ``root`` holds the raw tables as
``<table>.parquet``. Outputs go under ``out`` (by default a folder under the
session's ``spark.checkpoint.dir``, one per raw root):

``cleaned/<table>``
    Parquet cleaned zone.
``analysis/<report>``
    Single-file CSV reports with a header; ``analysis/languages`` is a text list.
``stats/profile_<table>``
    Single-file CSV profiles.
``quarantine/<table>``
    Removed raw rows with the reason they were removed.
``current/posts``
    Current-state posts, as committed snapshots (see :mod:`langpulse.operators.versions`).
``models/``
    The saved unanswered-question model and its scores.
``streams/<job>``
    Each streaming job's output and checkpoint.
``analysis/activity``
    Parquet: commits and opened pull requests per year, project and person, which three reports are made from.
``activity/<table>``
    The cleaned tables behind the repository panel; those with dated rows can be corrected year by year
    (see :mod:`langpulse.operators.yearly`).

Every write overwrites, so a rerun after a stop replaces what a stopped run
left behind. A job that writes returns its result read back from what it
wrote, which also cuts the lineage of the plan that produced it; a job that
only computes returns a lazy DataFrame for the caller to act on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from langpulse import DEFAULT_TOP_N, DEFAULT_YEARS
from langpulse.operators import cleaning, forks, profiling, trend, versions
from langpulse.operators.idsets import id_sets
from langpulse.operators.yearly import YearlyTable
from langpulse.plans import languages as lang
from langpulse.plans import communities, friendliness, model, quality, questions, repositories, weblog
from langpulse.sources import dump, sinks
from langpulse.sources.raw import raw_path, read_raw
from langpulse.sources.dumpcsv import read_metric_csv
from langpulse.sources.keylist import read_key_list, write_key_list
from langpulse.sources.schemas import ALL_RAW_TABLES, RAW_SCHEMAS, REPOSITORY_TABLES
from langpulse.streaming import jobs as streams

Years = tuple[int, int]

HELPERS = ("read_raw", "output_root", "cleaned", "cleaned_tables", "language_list", "cleaned_posts",
           "language_users", "activity_table", "contributor_sets")
"""Functions here that build inputs for jobs rather than run one."""

PROFILE_SCHEMA = (
    "col_name string, data_type string, num_rows bigint, num_nulls bigint, num_spaces bigint, "
    "num_blanks bigint, count bigint, min bigint, max bigint, num_distinct bigint"
)


def output_root(spark: SparkSession, root: str, out: str | None = None) -> str:
    """The output zone: ``out`` when given, else a folder under the session's checkpoint folder."""
    return (out or sinks.default_output_root(spark, root)).rstrip("/")


def cleaned(spark: SparkSession, root: str, table: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """A lazily cleaned repository table, straight from the raw zone."""
    return cleaning.clean_table(read_raw(spark, root, table), table, years)


def cleaned_tables(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, tables=REPOSITORY_TABLES):
    """Lazily cleaned repository tables keyed by table name."""
    return {t: cleaned(spark, root, t, years) for t in tables}


def language_list(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The top-``n`` project languages of the cleaned projects, as a lazy one-column table."""
    return lang.top_languages(cleaned(spark, root, "projects"), n)


def cleaned_posts(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Lazily cleaned posts: one row per post row and listed language tag."""
    return cleaning.clean_posts(read_raw(spark, root, "posts"), language_list(spark, root, n))


def _table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def _report(spark: SparkSession, df: DataFrame, path: str, order_by=None) -> DataFrame:
    schema: StructType = df.schema
    sinks.write_report(df, path, order_by)
    return sinks.read_report(spark, path, schema)


def _largest_first(measure: str):
    return [F.desc(measure), "year", "language"]


# Import -------------------------------------------------------------------------------------

def salvage_dump(spark: SparkSession, root: str, out: str | None = None, escape: str = '"') -> DataFrame:
    """Turn a downloaded dump (CSV, XML and text files) into the Parquet tables that all other jobs read.

    ``root`` is the dump folder (see :mod:`langpulse.sources.dump`). Readable records are
    written to ``out``, which is then the raw root of the other jobs. Each record that can't
    be read goes to ``out/quarantine/<table>``, as it stands in its file, with its problem.
    Returns the records per table and problem, ``none`` for readable ones.
    """
    raw = out or f"{output_root(spark, root)}/raw"
    tables = dump.tables_in_dump(spark, root)
    if not tables:
        raise ValueError(f"no table of a dump in {root}")

    def write(table: str) -> DataFrame:
        records = dump.read_dump_records(spark, root, table, escape).persist()  # both outputs come from one reading
        try:
            sinks.write_table(records.where("problem is null").drop("problem", "record"), raw_path(raw, table))
            set_aside = _table(spark, records.where("problem is not null").select("problem", "record"), f"{raw}/quarantine/{table}")
        finally:
            records.unpersist()
        counts = read_raw(spark, raw, table).select(F.lit("none").alias("problem")).union(set_aside.select("problem"))
        return counts.groupBy(F.lit(table).alias("table_name"), "problem").agg(F.count("*").alias("num_records"))

    return reduce(DataFrame.union, sinks.run_concurrently([(lambda t=t: write(t)) for t in tables]))


def import_dump(spark: SparkSession, root: str, out: str | None = None, escape: str = '"') -> DataFrame:
    """Do the same as :func:`salvage_dump`; return the rows written and the unreadable records for each table."""
    is_read = F.col("problem") == "none"
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("num_records"))), F.lit(0))
    return (salvage_dump(spark, root, out, escape).groupBy("table_name")
            .agg(count(is_read).alias("num_rows"), count(~is_read).alias("num_unreadable")))


def reports_from_dump_files(spark: SparkSession, root: str, out: str | None = None, escape: str = '"',
                            years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Run everything from a dump's own files to all reports; return the repository and Q&A panels as one.

    The imported tables are under ``raw``, beside the other outputs. Unreadable records are
    set aside there (see :func:`salvage_dump`), and counted in the report ``unreadable_records``.
    """
    base = output_root(spark, root, out)
    counts = salvage_dump(spark, root, f"{base}/raw", escape)
    sinks.write_report(counts.where("problem != 'none'"), f"{base}/analysis/unreadable_records", ["table_name", "problem"])
    refresh_all_reports(spark, f"{base}/raw", base, years, n)
    panels = [sinks.read_report(spark, f"{base}/analysis/{name}", schema) for name, schema in (
        ("repository_metrics", repositories.PANEL_SCHEMA), ("qa_metrics", questions.PANEL_SCHEMA))]
    return repositories.merge_metrics(panels)


# Cleaning -----------------------------------------------------------------------------------

def _clean_job(table: str):
    def job(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS) -> DataFrame:
        path = f"{output_root(spark, root, out)}/cleaned/{table}"
        return _table(spark, cleaned(spark, root, table, years), path)

    job.__name__ = f"clean_{table}"
    job.__doc__ = f"Clean the raw ``{table}`` table into ``cleaned/{table}``, replacing earlier output."
    return job


clean_users = _clean_job("users")
clean_projects = _clean_job("projects")
clean_project_languages = _clean_job("project_languages")
clean_commits = _clean_job("commits")
clean_pull_requests = _clean_job("pull_requests")
clean_pull_request_history = _clean_job("pull_request_history")
clean_issues = _clean_job("issues")
clean_issue_events = _clean_job("issue_events")


def clean_posts(spark: SparkSession, root: str, out: str | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Clean raw posts into ``cleaned/posts``: one row per post row and listed language tag."""
    path = f"{output_root(spark, root, out)}/cleaned/posts"
    return _table(spark, cleaned_posts(spark, root, n), path)


def clean_repository_dump(spark: SparkSession, root: str, out: str | None = None,
                          years: Years = DEFAULT_YEARS) -> DataFrame:
    """Clean all eight repository tables and report rows read and kept per table.

    Both counts are row counts of the raw and of the written cleaned files,
    which Parquet answers without reading column data; the sixteen counts run
    as concurrent jobs and only the numbers reach the driver.
    """
    base = output_root(spark, root, out)
    raws = {t: read_raw(spark, root, t) for t in REPOSITORY_TABLES}
    sinks.run_concurrently([
        (lambda t=t: sinks.write_table(cleaning.clean_table(raws[t], t, years), f"{base}/cleaned/{t}"))
        for t in REPOSITORY_TABLES])
    counts = sinks.run_concurrently([
        (lambda t=t: (t, raws[t].count(), spark.read.parquet(f"{base}/cleaned/{t}").count()))
        for t in REPOSITORY_TABLES])
    table = spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_kept bigint")
    return _table(spark, table.coalesce(1), f"{base}/stats/cleaning_counts")


REJECTABLE_TABLES = ("projects", "commits", "pull_requests", "pull_request_history", "issues", "issue_events")


def rejected_rows(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Quarantine the raw rows cleaning removes, with their reason, and count them per table and reason."""
    base = output_root(spark, root, out)
    sinks.run_concurrently([
        (lambda t=t: sinks.write_table(cleaning.rejected_rows(read_raw(spark, root, t), t, years),
                                       f"{base}/quarantine/{t}"))
        for t in REJECTABLE_TABLES])
    counts = [spark.read.parquet(f"{base}/quarantine/{t}").groupBy("reason").agg(F.count(F.lit(1)).alias("num_rows"))
              .select(F.lit(t).alias("table_name"), "reason", "num_rows") for t in REJECTABLE_TABLES]
    return reduce(DataFrame.unionByName, counts)


# Profiles -----------------------------------------------------------------------------------

def profile_repository_tables(spark: SparkSession, root: str, out: str | None = None,
                              years: Years = DEFAULT_YEARS) -> DataFrame:
    """Profile every cleaned column of the eight repository tables; one report per table."""
    base = output_root(spark, root, out)
    sinks.run_concurrently([
        (lambda t=t: sinks.write_report(profiling.profile_columns(cleaned(spark, root, t, years)),
                                        f"{base}/stats/profile_{t}"))
        for t in REPOSITORY_TABLES])
    frames = [sinks.read_report(spark, f"{base}/stats/profile_{t}", PROFILE_SCHEMA).select(
        F.lit(t).alias("table_name"), "*") for t in REPOSITORY_TABLES]
    return reduce(DataFrame.unionByName, frames)


def profile_posts(spark: SparkSession, root: str, out: str | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Profile seven columns of the cleaned posts into ``stats/profile_posts``."""
    base = output_root(spark, root, out)
    prof = profiling.profile_columns(cleaned_posts(spark, root, n), list(profiling.POSTS_PROFILED))
    return _report(spark, prof, f"{base}/stats/profile_posts")


def profile_raw_users(spark: SparkSession, root: str) -> DataFrame:
    """Profile all thirteen raw user columns, whatever their type."""
    return profiling.profile_columns(read_raw(spark, root, "users"))


def approx_profile(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Profile the raw commits with sketch-estimated distinct counts."""
    return profiling.profile_columns(read_raw(spark, root, "commits"), approx_lg_k=lg_k)


# Repository metrics -------------------------------------------------------------------------

def top_languages(spark: SparkSession, root: str, out: str | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Write the language list to ``analysis/languages``, one per line, and return it."""
    path = f"{output_root(spark, root, out)}/analysis/languages"
    write_key_list(language_list(spark, root, n), path)
    return read_language_list(spark, path)


def read_language_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a language list written one language per line, untrimmed."""
    return read_key_list(spark, path, "language")


def _metric_job(name: str):
    def job(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS,
            n: int = DEFAULT_TOP_N) -> DataFrame:
        tables = cleaned_tables(spark, root, years)
        metric = repositories.all_metrics(tables, lang.top_languages(tables["projects"], n))[name]
        path = f"{output_root(spark, root, out)}/analysis/{name}"
        return _report(spark, metric, path, _largest_first(name))

    job.__name__ = name
    job.__doc__ = f"Compute ``{name}`` per year and listed language into a single-file report, largest first."
    return job


num_projects = _metric_job("num_projects")
num_commits = _metric_job("num_commits")
num_users = _metric_job("num_users")
num_pull_requests = _metric_job("num_pull_requests")
num_pending_issues = _metric_job("num_pending_issues")

def write_metric_reports(spark: SparkSession, tables: dict[str, DataFrame], languages: DataFrame,
                         analysis: str) -> None:
    """Write the five single-metric reports under ``analysis``, as concurrent jobs.

    Three of them share the stored table ``activity``, so commits and pull requests are read once.
    """
    def write(metrics: dict[str, DataFrame]) -> list[Callable[[], None]]:
        return [(lambda name=name, metric=metric: sinks.write_report(metric, f"{analysis}/{name}", _largest_first(name)))
                for name, metric in metrics.items()]

    def write_activity() -> None:
        counts = repositories.activity_counts(tables["commits"], tables["pull_request_history"], tables["pull_requests"])
        activity = _table(spark, counts, f"{analysis}/activity")
        sinks.run_concurrently(write(repositories.activity_metrics(activity, tables["projects"], languages)))

    others = {name: metric for name, metric in repositories.all_metrics(tables, languages).items()
              if name in ("num_projects", "num_pending_issues")}
    sinks.run_concurrently([write_activity, *write(others)])


def read_metric_reports(spark: SparkSession, analysis: str) -> dict[str, DataFrame]:
    """Read the five single-metric reports back by position, dropping rows with a null field."""
    return {name: read_metric_csv(spark, f"{analysis}/{name}", name) for name, _ in repositories.METRIC_COLUMNS}


def merge_metric_reports(spark: SparkSession, root: str, out: str | None = None,
                         years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Write the five single-metric reports, read them back from CSV and merge them into the panel."""
    analysis = f"{output_root(spark, root, out)}/analysis"
    tables = cleaned_tables(spark, root, years)
    write_metric_reports(spark, tables, lang.top_languages(tables["projects"], n), analysis)
    panel = repositories.repository_panel(read_metric_reports(spark, analysis))
    return _report(spark, panel, f"{analysis}/repository_metrics_merged", ["year", "language"])


def repository_metrics(spark: SparkSession, root: str, out: str | None = None,
                       years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Write the language list, the five single-metric reports and the merged panel."""
    tables = cleaned_tables(spark, root, years, repositories.METRIC_TABLES)
    return write_repository_panel(spark, tables, f"{output_root(spark, root, out)}/analysis", n)


def write_repository_panel(spark: SparkSession, tables: dict[str, DataFrame], analysis: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Write the same reports as :func:`repository_metrics`, from cleaned tables, under ``analysis``."""
    write_key_list(lang.top_languages(tables["projects"], n), f"{analysis}/languages")
    languages = read_language_list(spark, f"{analysis}/languages")
    write_metric_reports(spark, tables, languages, analysis)
    panel = repositories.repository_panel(read_metric_reports(spark, analysis))
    return _report(spark, panel, f"{analysis}/repository_metrics", ["year", "language"])


def changes_since_last_dump(spark: SparkSession, root: str, previous: str, out: str | None = None,
                            years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Write the repository panel and list every figure that differs from ``previous``, the saved panel of an earlier dump."""
    old = sinks.read_report(spark, previous, repositories.PANEL_SCHEMA)
    return repositories.panel_changes(old, repository_metrics(spark, root, out, years, n))


YEARLY_TABLES = ("commits", "pull_request_history", "issues", "issue_events")
"""The tables behind the repository panel that are stored by year; projects and pull requests are stored whole."""


def activity_table(spark: SparkSession, base: str, table: str) -> YearlyTable:
    """The stored cleaned ``table`` (one of ``YEARLY_TABLES``) of the output zone ``base``."""
    schema = cleaning.clean_table(spark.createDataFrame([], RAW_SCHEMAS[table]), table).schema
    return YearlyTable(spark, f"{base}/activity/{table}", schema)


def store_activity(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Store the cleaned tables behind the repository panel so that single years can be corrected; return rows per table."""
    base = output_root(spark, root, out)

    def write(table: str) -> DataFrame:
        rows = cleaned(spark, root, table, years)
        if table in YEARLY_TABLES:
            activity_table(spark, base, table).write(rows)
            stored = activity_table(spark, base, table).read()
        else:
            stored = _table(spark, rows, f"{base}/activity/{table}")
        return stored.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("num_rows"))

    return reduce(DataFrame.union, sinks.run_concurrently([(lambda t=t: write(t)) for t in repositories.METRIC_TABLES]))


def reload_one_year(spark: SparkSession, root: str, year: int, out: str, years: Years = DEFAULT_YEARS,
                    n: int = DEFAULT_TOP_N) -> DataFrame:
    """Put a new delivery of one year's raw rows in place of the stored ones, and write the repository panel anew.

    ``root`` holds the delivery, the raw ``YEARLY_TABLES``, and ``out`` what :func:`store_activity` stored. Other
    years' files stay untouched. After a stop midway each table holds the year either as it was or as
    delivered, never in part; running the job again completes it.
    """
    base = out.rstrip("/")
    sinks.run_concurrently([(lambda t=t: activity_table(spark, base, t).replace_year(cleaned(spark, root, t, years), year))
                            for t in YEARLY_TABLES])
    tables = {t: activity_table(spark, base, t).read() if t in YEARLY_TABLES else spark.read.parquet(f"{base}/activity/{t}")
              for t in repositories.METRIC_TABLES}
    return write_repository_panel(spark, tables, f"{base}/analysis", n)


def open_issue_backlog(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Issues open at the end of each year, per listed language, whenever they were created."""
    projects = cleaned(spark, root, "projects")
    return repositories.open_issue_backlog(read_raw(spark, root, "issues"), read_raw(spark, root, "issue_events"),
                                           projects, lang.top_languages(projects, n), years)


def active_users_per_year(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Distinct contributors, commit authors and pull-request openers per year, all languages."""
    t = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests"))
    return repositories.active_users_per_year(t["commits"], t["pull_request_history"], t["pull_requests"])


def approx_num_users(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Sketch-estimated distinct contributors per activity year and listed language."""
    t = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests", "projects"))
    return repositories.approx_num_users(t["commits"], t["pull_request_history"], t["pull_requests"],
                                         t["projects"], lang.top_languages(t["projects"], n))


def contributor_retention(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS,
                          n: int = DEFAULT_TOP_N) -> DataFrame:
    """Contributors per year and listed language, and how many stay active in that language the next year."""
    t = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests", "projects"))
    return repositories.contributor_retention(t["commits"], t["pull_request_history"], t["pull_requests"],
                                              t["projects"], lang.top_languages(t["projects"], n), years[1])


def fork_activity_by_language(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS,
                              n: int = DEFAULT_TOP_N) -> DataFrame:
    """Commits per year and listed language, with the part made in forks and its share."""
    return repositories.fork_activity_by_language(cleaned(spark, root, "commits", years),
                                                  read_raw(spark, root, "projects"), language_list(spark, root, n))


def language_share_of_activity(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS,
                               n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each listed language's yearly share of all commits, contributors and questions."""
    tables = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests", "projects"))
    return repositories.language_share_of_activity(tables, read_raw(spark, root, "posts"),
                                                   lang.top_languages(tables["projects"], n))


def pull_request_merge_rate(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Share of opened pull requests that are ever merged, per opening year and base-project language."""
    t = cleaned_tables(spark, root, tables=("pull_request_history", "pull_requests", "projects"))
    return repositories.pull_request_merge_rate(t["pull_request_history"], t["pull_requests"], t["projects"],
                                                lang.top_languages(t["projects"], n))


def issue_close_time(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Mean calendar days from an issue's creation to its first close, per creation year and listed language."""
    projects = cleaned(spark, root, "projects")
    return repositories.issue_close_time(read_raw(spark, root, "issues"), read_raw(spark, root, "issue_events"),
                                         projects, lang.top_languages(projects, n), years)


def language_rank_changes(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Yearly rank of each listed language by new projects, with the change from the year before."""
    projects = cleaned(spark, root, "projects")
    return repositories.language_rank_changes(repositories.num_projects(projects, lang.top_languages(projects, n)))


def project_commits_per_year(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Cleaned commit rows and distinct authors per project and year."""
    return repositories.project_commits_per_year(cleaned(spark, root, "commits", years))


def top_projects_by_commits(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, k: int = 100) -> DataFrame:
    """The ``k`` known projects with the most cleaned commits, ranked, with their language."""
    return repositories.top_projects_by_commits(cleaned(spark, root, "commits", years),
                                                cleaned(spark, root, "projects"), k)


def pull_request_actions(spark: SparkSession, root: str) -> DataFrame:
    """Pull-request events and distinct pull requests per event year and action."""
    return repositories.pull_request_actions(cleaned(spark, root, "pull_request_history"))


def commit_year_histogram(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Raw commit rows per calendar year, null year included, flagged by the year range."""
    return repositories.commit_year_histogram(read_raw(spark, root, "commits"), years)


def orphan_references(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS) -> DataFrame:
    """Cleaned rows whose reference finds no row in the referenced table, per reference."""
    t = cleaned_tables(spark, root, years, ("commits", "projects", "pull_requests", "pull_request_history",
                                            "issues", "issue_events"))
    return quality.orphan_references(t, read_raw(spark, root, "users"))


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every raw table."""
    frames = [quality.repeat_count(read_raw(spark, root, t), t) for t in ALL_RAW_TABLES]
    return reduce(DataFrame.unionByName, frames)


# Q&A metrics --------------------------------------------------------------------------------

def _qa_job(measure: str):
    def job(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
        return questions.qa_metric(cleaned_posts(spark, root, n), measure)

    job.__name__ = measure
    job.__doc__ = f"``{measure}`` per creation year and listed language tag."
    return job


so_num_questions = _qa_job("so_num_questions")
so_num_answers = _qa_job("so_num_answers")
so_num_users = _qa_job("so_num_users")
so_total_score = _qa_job("so_total_score")
so_unanswered_questions = _qa_job("so_unanswered_questions")
so_avg_response_time = _qa_job("so_avg_response_time")


def qa_metrics(spark: SparkSession, root: str, out: str | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Clean posts into ``cleaned/posts``, then write the Q&A panel from what was written."""
    base = output_root(spark, root, out)
    posts = _table(spark, cleaned_posts(spark, root, n), f"{base}/cleaned/posts")
    return _report(spark, questions.qa_panel(posts), f"{base}/analysis/qa_metrics", ["year", "language"])


def so_totals_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Questions, answers and distinct askers per creation year over all post rows."""
    return questions.so_totals_per_year(read_raw(spark, root, "posts"))


def tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """(post row, tag) pairs per distinct tag, over all tags."""
    return questions.tag_counts(read_raw(spark, root, "posts"))


def time_to_first_answer(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Days from a question to its first answer, per question year and listed language."""
    return questions.time_to_first_answer(read_raw(spark, root, "posts"), language_list(spark, root, n))


def accepted_answer_rate(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Share of questions whose accepted answer is in the dump, per question year and listed language."""
    return questions.accepted_answer_rate(read_raw(spark, root, "posts"), language_list(spark, root, n))


def language_tag_gap(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Listed languages that no post tag equals, with their project counts."""
    return lang.language_tag_gap(cleaned(spark, root, "projects"), read_raw(spark, root, "posts"), n)


def response_time_quantiles(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Closed-post count and approximate median and 90th-percentile days to close per language."""
    return questions.response_time_quantiles(cleaned_posts(spark, root, n))


def approx_so_num_users(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Sketch-estimated distinct post owners per year and listed language."""
    return questions.approx_so_num_users(cleaned_posts(spark, root, n))


def language_panel(spark: SparkSession, root: str, out: str | None = None,
                   years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Outer-merge the repository panel and the Q&A panel on ``(year, language)``."""
    repo = repository_metrics(spark, root, out, years, n)
    qa = qa_metrics(spark, root, out, n)
    return repositories.merge_metrics([repo, qa])


# Communities --------------------------------------------------------------------------------

def language_users(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Contributors of the listed languages, as ``(year, language, user_id)``; rows may repeat."""
    t = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests", "projects"))
    return repositories.language_users(*t.values(), lang.top_languages(t["projects"], n))


def project_lifetime(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Median years from a project's creation to its last commit, per creation year and listed language."""
    return communities.project_lifetime(cleaned(spark, root, "commits", years), cleaned(spark, root, "projects"),
                                        language_list(spark, root, n))


def newcomer_share(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Contributors per year and listed language, and the share that was never active in it before."""
    return communities.newcomer_share(language_users(spark, root, years, n), years[0])


def contributors_per_period(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Distinct contributors per listed language over every span of years."""
    return communities.contributors_per_period(language_users(spark, root, years, n), years)


CONTRIBUTOR_SETS = "year int, language string, bucket bigint, members binary"


def contributor_sets(spark: SparkSession, base: str) -> YearlyTable:
    """The stored contributors of each year and language in the output zone ``base``."""
    return YearlyTable(spark, f"{base}/activity/contributor_sets", spark.createDataFrame([], CONTRIBUTOR_SETS).schema)


def recent_contributors(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS,
                        n: int = DEFAULT_TOP_N) -> DataFrame:
    """Store each year's contributors per listed language as sets, and count those of every three years from them."""
    stored = contributor_sets(spark, output_root(spark, root, out))
    stored.write(id_sets(language_users(spark, root, years, n), ["year", "language"], "user_id"))
    return communities.recent_contributors(stored.read(), years=years)


def language_migration(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Authors per year by their main language and the one they had the year before."""
    t = cleaned_tables(spark, root, years, ("commits", "projects"))
    return communities.language_migration(t["commits"], t["projects"], lang.top_languages(t["projects"], n))


def core_contributors(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The fewest authors who made half of a listed language's commits, per year."""
    return communities.core_contributors(cleaned(spark, root, "commits", years), cleaned(spark, root, "projects"),
                                         language_list(spark, root, n))


def shared_contributors(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """People who contribute to both languages, per pair of listed languages."""
    return communities.shared_contributors(language_users(spark, root, years, n))


def contributor_countries(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Contributors per listed language and the country in their profile."""
    return communities.contributor_countries(language_users(spark, root, years, n), read_raw(spark, root, "users"))


def language_code_size(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Projects that hold code in each listed language, and how many bytes, whatever their main language."""
    return communities.language_code_size(read_raw(spark, root, "project_languages"), language_list(spark, root, n))


def first_question_reception(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Unanswered questions and mean score of people's first and later questions, per year and listed language."""
    return communities.first_question_reception(read_raw(spark, root, "posts"), language_list(spark, root, n))


def answering_community(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Answers and answerers per year and listed language, and how many of them ask there too."""
    return communities.answering_community(read_raw(spark, root, "posts"), language_list(spark, root, n))


def first_pull_request_reception(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """People's first and later pull requests that were merged or ignored, per year and listed language."""
    t = cleaned_tables(spark, root, tables=("pull_requests", "projects"))
    return communities.first_pull_request_reception(read_raw(spark, root, "pull_request_history"), *t.values(),
                                                    lang.top_languages(t["projects"], n))


def contributor_networks(spark: SparkSession, root: str, years: Years = DEFAULT_YEARS, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Groups of contributors that shared projects connect, per listed language."""
    t = cleaned_tables(spark, root, years, ("commits", "pull_request_history", "pull_requests", "projects"))
    active = repositories.activity(t["commits"], t["pull_request_history"], t["pull_requests"])
    return communities.contributor_networks(active, t["projects"], lang.top_languages(t["projects"], n))


def language_friendliness(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS,
                          n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank the listed languages by how friendly their communities are, from both panels."""
    ranking = friendliness.language_friendliness(language_panel(spark, root, out, years, n))
    return _report(spark, ranking, f"{output_root(spark, root, out)}/analysis/language_friendliness", ["rank"])


# Web log ------------------------------------------------------------------------------------

def requests_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Web-log lines per user field."""
    return weblog.requests_per_user(read_raw(spark, root, "weblog"))


def visit_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of users at each request count."""
    return weblog.visit_frequency(weblog.requests_per_user(read_raw(spark, root, "weblog")))


def account_ips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one ``(user,List(ip, ...))`` line per account holder to ``analysis/account_ips``."""
    base = output_root(spark, root, out)
    per_user = _table(spark, weblog.account_ips(read_raw(spark, root, "weblog"), read_raw(spark, root, "accounts")),
                      f"{base}/analysis/account_ips_table")
    sinks.write_lines(weblog.account_ip_lines(per_user), f"{base}/analysis/account_ips")
    return per_user



# Forks, trends, versions ---------------------------------------------------------------------

def fork_roots(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every fork chain of the raw projects to its original project; forks and depth per root."""
    return forks.fork_roots(read_raw(spark, root, "projects"))


def language_trend_fit(spark: SparkSession, root: str, n: int = DEFAULT_TOP_N, origin_year: int = 2013) -> DataFrame:
    """Least-squares trend of yearly new projects per listed language; intercept at ``origin_year``."""
    projects = cleaned(spark, root, "projects")
    per_year = repositories.num_projects(projects, lang.top_languages(projects, n))
    fit = trend.linear_trend(per_year, "language", "year", "num_projects", x_origin=origin_year)
    return fit.withColumnRenamed("num_points", "num_years")


def upsert_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all raw post versions into the stored current-state table ``current/posts``.

    The stored table is read, merged with the incoming versions by post id
    (the greatest ``last_activity_date`` wins) and committed as a new snapshot;
    merging the same input again yields the same rows.
    """
    table = versions.VersionedTable(spark, f"{output_root(spark, root, out)}/current/posts", RAW_SCHEMAS["posts"])
    merged = versions.merge_versions(table.read(), read_raw(spark, root, "posts"), ["id"], "last_activity_date")
    version = table.next_version()
    table.write(merged, version)
    return table.read()


# Streaming ----------------------------------------------------------------------------------

def _stream_out(spark: SparkSession, root: str, name: str, out: str | None) -> str:
    return f"{output_root(spark, root, out)}/streams/{name}"


def stream_clean_commits(spark: SparkSession, root: str, out: str | None = None,
                         years: Years = DEFAULT_YEARS) -> DataFrame:
    """Clean commits as they arrive under ``root``, appending to ``streams/stream_clean_commits``."""
    return streams.stream_clean_commits(spark, streams.raw_stream_path(root, "commits"),
                                        _stream_out(spark, root, "stream_clean_commits", out), years)


def stream_num_commits(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS,
                       n: int = DEFAULT_TOP_N) -> DataFrame:
    """Maintain commits per year and listed language as commits arrive; projects are read once, statically."""
    return streams.stream_num_commits(spark, streams.raw_stream_path(root, "commits"),
                                      read_raw(spark, root, "projects"),
                                      _stream_out(spark, root, "stream_num_commits", out), years, n)


def stream_requests_per_user(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Maintain request counts per user field as web-log files arrive."""
    return streams.stream_requests_per_user(spark, streams.raw_stream_path(root, "weblog"),
                                            _stream_out(spark, root, "stream_requests_per_user", out))


def stream_requests_per_hour(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count requests per hour and user as web-log files arrive, lines up to three hours late included."""
    return streams.stream_requests_per_hour(spark, streams.raw_stream_path(root, "weblog"),
                                            _stream_out(spark, root, "stream_requests_per_hour", out))


def stream_qa_metrics(spark: SparkSession, root: str, out: str | None = None, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Maintain the Q&A panel as post files arrive; the language list comes from the static projects."""
    return streams.stream_qa_metrics(spark, streams.raw_stream_path(root, "posts"), read_raw(spark, root, "projects"),
                                     _stream_out(spark, root, "stream_qa_metrics", out), n)


def stream_upsert_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the current-state posts table up to date as post-version files arrive."""
    return streams.stream_upsert_posts(spark, streams.raw_stream_path(root, "posts"),
                                       _stream_out(spark, root, "stream_upsert_posts", out))


def unanswered_question_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the unanswered-question model on the raw posts, save it, and report train and held-out scores.

    The examples are not cached here: MLlib caches its own assembled training
    instances when its input is not cached, which is cheaper than caching the
    examples and re-running the feature stages on every iteration.
    """
    base = output_root(spark, root, out)
    examples = model.question_examples(read_raw(spark, root, "posts"))
    fitted = model.train_unanswered_model(examples)
    fitted.write().overwrite().save(f"{base}/models/unanswered_question")
    return _table(spark, model.evaluate(fitted, examples).coalesce(1), f"{base}/models/unanswered_question_scores")


# Full refresh --------------------------------------------------------------------------------

def refresh_all_reports(spark: SparkSession, root: str, out: str | None = None, years: Years = DEFAULT_YEARS,
                        n: int = DEFAULT_TOP_N, resume: bool = True) -> DataFrame:
    """Run raw files to reports in stages, each reading only what earlier stages wrote.

    Stages: clean the eight repository tables; write the language list; clean
    posts; profile every cleaned table; write the five single-metric reports,
    the repository panel and the Q&A panel. With ``resume``, a stage whose
    output was committed by a refresh with the same parameters and raw files, and
    not written since, is skipped, so a rerun after a stop redoes only unfinished
    stages; once a stage is redone, every later stage is redone too.
    Returns one row per written report with its row count.
    """
    base = output_root(spark, root, out)
    redo = not resume
    made_from = sinks.fingerprint(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in (*REPOSITORY_TABLES, "posts")], years, n)

    def stages(items: list[tuple[str, Callable[[str], None]]]) -> None:
        """Run the unfinished stages of one group side by side; a redone group forces later ones."""
        nonlocal redo
        todo = [(p, build) for p, build in items if redo or not sinks.is_current(spark, p, made_from)]

        def run(path: str, build: Callable[[str], None]) -> None:
            build(path)
            sinks.mark_current(spark, path, made_from)

        sinks.run_concurrently([(lambda p=p, build=build: run(p, build)) for p, build in todo])
        redo = redo or bool(todo)

    stages([(f"{base}/cleaned/{t}", lambda p, t=t: sinks.write_table(cleaned(spark, root, t, years), p))
            for t in REPOSITORY_TABLES])
    zone = {t: spark.read.parquet(f"{base}/cleaned/{t}") for t in REPOSITORY_TABLES}

    stages([(f"{base}/analysis/languages", lambda p: write_key_list(lang.top_languages(zone["projects"], n), p))])
    languages = read_language_list(spark, f"{base}/analysis/languages")

    stages([(f"{base}/cleaned/posts", lambda p: sinks.write_table(
        cleaning.clean_posts(read_raw(spark, root, "posts"), languages), p))])
    posts = spark.read.parquet(f"{base}/cleaned/posts")

    reports = {"languages": f"{base}/analysis/languages"}
    metrics = repositories.all_metrics(zone, languages)
    group = [(f"{base}/stats/profile_{t}", lambda p, t=t: sinks.write_report(profiling.profile_columns(zone[t]), p))
             for t in REPOSITORY_TABLES]
    group.append((f"{base}/stats/profile_posts", lambda p: sinks.write_report(
        profiling.profile_columns(posts, list(profiling.POSTS_PROFILED)), p)))
    group += [(f"{base}/analysis/{m}", lambda p, m=m: sinks.write_report(metrics[m], p, _largest_first(m)))
              for m, _ in repositories.METRIC_COLUMNS]
    group.append((f"{base}/analysis/qa_metrics", lambda p: sinks.write_report(
        questions.qa_panel(posts), p, ["year", "language"])))
    stages(group)
    for t in REPOSITORY_TABLES:
        reports[f"profile_{t}"] = f"{base}/stats/profile_{t}"
    reports["profile_posts"] = f"{base}/stats/profile_posts"
    for m, _ in repositories.METRIC_COLUMNS:
        reports[m] = f"{base}/analysis/{m}"

    stages([(f"{base}/analysis/repository_metrics", lambda p: sinks.write_report(
        repositories.repository_panel(read_metric_reports(spark, f"{base}/analysis")), p, ["year", "language"]))])
    reports["repository_metrics"] = f"{base}/analysis/repository_metrics"
    reports["qa_metrics"] = f"{base}/analysis/qa_metrics"

    counts = []
    for report, path in reports.items():
        if report == "languages":
            rows = spark.read.text(path)
        else:
            rows = spark.read.option("header", "true").csv(path)
        counts.append(rows.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(report).alias("report"), "num_rows"))
    return reduce(DataFrame.unionByName, counts)


def _refresh_inventory_sql() -> str:
    parts = {"languages": lang.TOP_LANGUAGES_SQL, "profile_posts": profiling.PROFILE_POSTS_SQL,
             "repository_metrics": repositories.REPOSITORY_METRICS_SQL, "qa_metrics": questions.QA_METRICS_SQL,
             "num_projects": repositories.NUM_PROJECTS_SQL, "num_commits": repositories.NUM_COMMITS_SQL,
             "num_users": repositories.NUM_USERS_SQL, "num_pull_requests": repositories.NUM_PULL_REQUESTS_SQL,
             "num_pending_issues": repositories.NUM_PENDING_ISSUES_SQL}
    for t, cols in profiling.CLEANED_PROFILE_COLUMNS.items():
        parts[f"profile_{t}"] = cleaning.with_cleaned_sql(profiling.profile_sql(f"cl_{t}", cols))
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS report, count(*) AS num_rows FROM ({sql})"
                                for name, sql in parts.items())


REFRESH_ALL_REPORTS_SQL = _refresh_inventory_sql()
"""Equivalent SQL (DuckDB) of the report inventory: each report's row count, for tests."""
