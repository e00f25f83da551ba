"""Structured Streaming versions of the cleaning and metric jobs.

Each job reads a raw table as a file stream (new dump files landing in a
folder), keeps its progress and aggregation state in a checkpoint folder, and
writes each micro-batch's result with a sink that is idempotent per batch id:

* appends go to Spark's file sink, whose metadata log commits each batch once;
* aggregates whose state is small or must be exact per key (distinct owners,
  per-user counts) run in ``update`` mode on Spark's state store, and the rows
  that a batch changed are added to an
  :class:`~langpulse.operators.versions.IncrementalTable`, as post versions are;
* additive totals (commit counts) are pre-aggregated inside each micro-batch
  and added to the previous snapshot, keeping the state store out of the path.

Snapshot numbers are batch ids, so a batch replayed after a stop rewrites its
own snapshot from the one before it.

Each job has two forms: ``*_writer`` returns the configured, unstarted
``DataStreamWriter``, to be started with any trigger (for example
``.trigger(processingTime="1 minute").start()`` for a continuously running
stream); ``stream_*`` starts it with the available-now trigger, waits until the
input present at start is processed, and returns the result table.

A restart with the same checkpoint folder resumes after the last committed
batch: no input is skipped or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from langpulse import DEFAULT_TOP_N, DEFAULT_YEARS
from langpulse.functions.columns import log_request_instant, space_fields, utc_wall_clock
from langpulse.operators import cleaning
from langpulse.operators.versions import IncrementalTable, VersionedTable, latest_versions
from langpulse.plans import languages as lang
from langpulse.plans import weblog
from langpulse.plans.questions import response_days
from langpulse.sources import sinks
from langpulse.sources.schemas import CLEANED_SCHEMAS, RAW_SCHEMAS


def stream_source(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def raw_stream_path(root: str, table: str) -> str:
    """Stream path of ``<root>/<table>.parquet``; a glob, so a single file works as well as a folder."""
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with the available-now trigger has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed snapshot of a stream's stored table."""
    return VersionedTable(spark, path, schema).read()


def language_list_once(spark: SparkSession, projects: DataFrame, path: str, n: int) -> DataFrame:
    """The top-``n`` language list of the static projects, computed on the first run and kept at ``path``.

    Micro-batches then read a file of at most ``n`` rows instead of
    re-aggregating the project table, and a restart keeps the same list.
    """
    if not sinks.is_complete(spark, path):
        sinks.write_table(lang.top_languages(cleaning.clean_table(projects, "projects"), n), path)
    return spark.read.parquet(path)


def clean_commits_writer(spark: SparkSession, source: str, out: str, years=DEFAULT_YEARS,
                         max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that cleans commits as dump files arrive and appends them to ``out/cleaned``."""
    cleaned = cleaning.clean_table(stream_source(spark, source, "commits", max_files_per_trigger), "commits", years)
    return (cleaned.writeStream.format("parquet").option("path", f"{out}/cleaned")
            .option("checkpointLocation", f"{out}/checkpoint").outputMode("append"))


def stream_clean_commits(spark: SparkSession, source: str, out: str, years=DEFAULT_YEARS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean the commits that have arrived, appending to ``out/cleaned``; returns the cleaned table."""
    run_available(clean_commits_writer(spark, source, out, years, max_files_per_trigger)
                  .trigger(availableNow=True).start())
    return spark.read.schema(CLEANED_SCHEMAS["commits"]).parquet(f"{out}/cleaned")


def num_commits_writer(spark: SparkSession, source: str, projects: DataFrame, out: str, years=DEFAULT_YEARS,
                       n: int = DEFAULT_TOP_N, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that maintains commits per year and listed language in ``out/table``.

    ``projects`` is the raw project table, read as a static table; the language
    list is computed from it once and written to ``out/languages``. Each
    micro-batch is cleaned and counted per ``(year, project_id)`` before it meets
    the listed projects, so a very busy project adds one row per year to the
    join, and its per-language counts are added to the stored totals. Snapshot
    ``k`` of the totals is snapshot ``k-1`` plus batch ``k``, so a replayed batch
    recomputes the same snapshot and nothing is counted twice.
    """
    clean_p = cleaning.clean_table(projects, "projects")
    listed = lang.listed_projects(clean_p, language_list_once(spark, projects, f"{out}/languages", n))
    table = VersionedTable(spark, f"{out}/table", "year int, language string, num_commits bigint")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        commits = cleaning.clean_table(batch, "commits", years)
        per_project = commits.groupBy("year", "project_id").agg(F.count(F.lit(1)).alias("n"))
        delta = per_project.join(listed, "project_id").groupBy("year", "language").agg(
            F.sum("n").alias("num_commits"))
        current = table.read(before=batch_id)
        totals = current.unionByName(delta).groupBy("year", "language").agg(
            F.sum("num_commits").cast("bigint").alias("num_commits"))
        table.write(totals, batch_id)

    raw = stream_source(spark, source, "commits", max_files_per_trigger)
    return raw.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(add_batch)


def stream_num_commits(spark: SparkSession, source: str, projects: DataFrame, out: str, years=DEFAULT_YEARS,
                       n: int = DEFAULT_TOP_N, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the commits that have arrived and return the commit counts per year and listed language."""
    run_available(num_commits_writer(spark, source, projects, out, years, n, max_files_per_trigger)
                  .trigger(availableNow=True).start())
    return snapshot_table(spark, f"{out}/table", "year int, language string, num_commits bigint")


REQUESTS_PER_USER_SCHEMA = "user_id string, num_requests bigint"


def requests_table(spark: SparkSession, out: str) -> IncrementalTable:
    """The stored request counts of :func:`requests_per_user_writer`."""
    return IncrementalTable(spark, f"{out}/table", REQUESTS_PER_USER_SCHEMA, ["user_id"])


def requests_per_user_writer(spark: SparkSession, source: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that maintains request counts per user field in ``out/table``."""
    counts = weblog.requests_per_user(stream_source(spark, source, "weblog", max_files_per_trigger))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(requests_table(spark, out).write))


def stream_requests_per_user(spark: SparkSession, source: str, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the log lines that have arrived and return request counts per user field."""
    run_available(requests_per_user_writer(spark, source, out, max_files_per_trigger)
                  .trigger(availableNow=True).start())
    return requests_table(spark, out).read()


def requests_per_hour_writer(spark: SparkSession, source: str, out: str, lateness: str = "3 hours",
                             max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that appends finished hours of request counts per user to ``out/hours``."""
    lines = stream_source(spark, source, "weblog", max_files_per_trigger)
    fields = lines.select(space_fields("line").alias("f"), log_request_instant("line").alias("ts"))
    timed = fields.where((F.size("f") >= 3) & F.col("ts").isNotNull()).select("ts", F.col("f")[2].alias("user_id"))
    hourly = (timed.withWatermark("ts", lateness)
              .groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("num_requests"))
              .select(utc_wall_clock("w.start").alias("hour_start"), "user_id", "num_requests"))
    return (hourly.writeStream.format("parquet").option("path", f"{out}/hours").outputMode("append")
            .option("checkpointLocation", f"{out}/checkpoint"))


def stream_requests_per_hour(spark: SparkSession, source: str, out: str, lateness: str = "3 hours",
                             max_files_per_trigger: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Requests per hour of request time and user field, tolerating lines up to ``lateness`` late.

    Hours are emitted (appended to ``out/hours``) once the watermark shows no
    more late line can reach them, and their state is then dropped. When the
    log is complete (``end_of_input``), the hours still open behind the final
    watermark are read from the query's state store and added to the result,
    so the log is never scanned again.
    """
    checkpoint = f"{out}/checkpoint"
    run_available(requests_per_hour_writer(spark, source, out, lateness, max_files_per_trigger)
                  .trigger(availableNow=True).start())
    done = spark.read.schema("hour_start timestamp_ntz, user_id string, num_requests bigint").parquet(f"{out}/hours")
    if not end_of_input or not sinks.path_exists(spark, f"{checkpoint}/state"):
        return done
    open_hours = spark.read.format("statestore").load(checkpoint).select(
        utc_wall_clock("key.window.start").alias("hour_start"),
        F.col("key.user_id").alias("user_id"),
        F.col("value.count").cast("bigint").alias("num_requests"),
    )
    return done.unionByName(open_hours)


QA_OWNER_SCHEMA = ("year int, language string, owner_id bigint, q bigint, a bigint, s bigint, u bigint, "
                   "d bigint, c bigint")


def qa_owner_table(spark: SparkSession, out: str) -> IncrementalTable:
    """The stored state of :func:`qa_metrics_writer`."""
    return IncrementalTable(spark, f"{out}/table", QA_OWNER_SCHEMA, ["year", "language", "owner_id"])


def qa_metrics_writer(spark: SparkSession, source: str, projects: DataFrame, out: str, n: int = DEFAULT_TOP_N,
                      max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that maintains the per-owner Q&A state behind the panel in ``out/table``.

    A distinct count cannot be updated incrementally from a total, so the state
    is kept per ``(year, language, owner_id)`` with the additive measures
    summed; the panel is one aggregation over that table, in which every
    non-null owner is one distinct user.
    """
    listed = language_list_once(spark, projects, f"{out}/languages", n)
    posts = cleaning.clean_posts(stream_source(spark, source, "posts", max_files_per_trigger), listed)
    dated = posts.where(F.col("year").isNotNull())
    per_owner = dated.groupBy("year", "language", "owner_id").agg(
        F.count_if(F.col("post_type") == 1).alias("q"),
        F.sum("answer_count").alias("a"),
        F.sum("score").alias("s"),
        F.count_if((F.col("post_type") == 1) & (F.col("answer_count") == 0)).alias("u"),
        F.sum(response_days()).alias("d"),
        F.count(response_days()).alias("c"),
    )
    return (per_owner.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(qa_owner_table(spark, out).write))


def stream_qa_metrics(spark: SparkSession, source: str, projects: DataFrame, out: str, n: int = DEFAULT_TOP_N,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the posts that have arrived and return the Q&A panel."""
    run_available(qa_metrics_writer(spark, source, projects, out, n, max_files_per_trigger)
                  .trigger(availableNow=True).start())
    state = qa_owner_table(spark, out).read()
    return state.groupBy("year", "language").agg(
        F.nullif(F.sum("q"), F.lit(0)).cast("bigint").alias("so_num_questions"),
        F.sum("a").cast("bigint").alias("so_num_answers"),
        F.count("owner_id").alias("so_num_users"),
        F.sum("s").cast("bigint").alias("so_total_score"),
        F.sum("u").cast("bigint").alias("so_unanswered_questions"),
        (F.try_divide(F.sum("d"), F.sum("c")) / F.lit(3600.0)).alias("so_avg_response_time"),
    )


CURRENT_POSTS_SCHEMA = ("id bigint, post_type_id bigint, score bigint, answer_count bigint, "
                        "last_activity_date string, tags string, body string")


def current_posts_table(spark: SparkSession, out: str) -> IncrementalTable:
    """The stored current posts of :func:`upsert_posts_writer`."""
    return IncrementalTable(spark, f"{out}/table", CURRENT_POSTS_SCHEMA, ["id"], "last_activity_date")


def upsert_posts_writer(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """The unstarted stream that merges arriving post versions into the current-state table ``out/table``."""
    cols = ["id", "post_type_id", "score", "answer_count", "last_activity_date", "tags", "body"]
    versions = stream_source(spark, source, "posts", max_files_per_trigger).select(*cols)
    table = current_posts_table(spark, out)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write(latest_versions(batch, ["id"], "last_activity_date"), batch_id)

    return versions.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(add)


def stream_upsert_posts(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the post versions that have arrived; newer ``last_activity_date`` wins. Returns the current table."""
    run_available(upsert_posts_writer(spark, source, out, max_files_per_trigger).trigger(availableNow=True).start())
    return current_posts_table(spark, out).read()

